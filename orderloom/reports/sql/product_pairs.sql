SELECT one.product_id AS product_a, other.product_id AS product_b, count(DISTINCT order_id) AS times_bought_together
FROM staged_sales AS one
JOIN staged_sales AS other USING (order_id)
WHERE other.product_id > one.product_id
GROUP BY ALL
ORDER BY times_bought_together DESC, product_a, product_b
