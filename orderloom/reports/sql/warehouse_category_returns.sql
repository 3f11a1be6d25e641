WITH confirmed AS (SELECT order_id FROM order_returns WHERE lower(returned) = 'yes')
SELECT
    category,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_id IN (SELECT * FROM confirmed)) AS returned_orders,
    100 * returned_orders / nullif(total_orders, 0) AS return_rate
FROM wh_transaction
JOIN wh_product USING (product_id)
JOIN wh_sub_category USING (sub_category_id)
JOIN wh_category USING (category_id)
GROUP BY category
