WITH confirmed AS (SELECT order_id FROM order_returns WHERE lower(returned) = 'yes'),
lines AS (
    SELECT *, CAST(year(order_date) AS INTEGER) AS year
    FROM wh_transaction
    LEFT JOIN wh_location USING (location_id)
    LEFT JOIN wh_product USING (product_id)
    LEFT JOIN wh_sub_category USING (sub_category_id)
    LEFT JOIN wh_category USING (category_id)
)
SELECT
    CAST(grouping(continent, category, year) AS INTEGER) AS total_level,
    continent,
    category,
    year,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_id IN (SELECT * FROM confirmed)) AS returned_orders,
    sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS net_revenue
FROM lines
GROUP BY CUBE (continent, category, year)
HAVING count(*) > 0
