SELECT
    category,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM order_returns)) AS returned_orders,
    100 * returned_orders / nullif(total_orders, 0) AS return_rate_pct
FROM staged_sales
WHERE category IS NOT NULL
GROUP BY category
