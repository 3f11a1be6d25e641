SELECT customer_segment, count(DISTINCT order_id) AS total_orders
FROM wh_transaction
GROUP BY customer_segment
