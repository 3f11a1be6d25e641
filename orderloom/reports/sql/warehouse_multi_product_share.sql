SELECT 100 * count(*) FILTER (products > 1) / nullif(count(order_id), 0) AS multi_product_percent
FROM (SELECT order_id, count(DISTINCT product_id) AS products FROM wh_transaction GROUP BY order_id)
