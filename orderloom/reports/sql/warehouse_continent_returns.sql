WITH confirmed AS (SELECT order_id FROM order_returns WHERE lower(returned) = 'yes')
SELECT
    continent,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_id IN (SELECT * FROM confirmed)) AS returned_orders,
    100 * returned_orders / nullif(total_orders, 0) AS return_rate_percentage
FROM wh_transaction
JOIN wh_location USING (location_id)
GROUP BY continent
