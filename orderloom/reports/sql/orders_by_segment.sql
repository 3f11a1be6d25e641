SELECT customer_segment, count(DISTINCT order_id) AS total_orders
FROM staged_sales
GROUP BY customer_segment
