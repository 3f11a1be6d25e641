WITH located AS (
    SELECT order_id, max(continent) OVER (PARTITION BY city) AS continent
    FROM staged_sales
    WHERE city IS NOT NULL
)
SELECT
    continent,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (order_id IN (SELECT order_id FROM order_returns)) AS returned_orders,
    100 * returned_orders / nullif(total_orders, 0) AS return_rate_pct
FROM located
GROUP BY continent
ORDER BY return_rate_pct DESC NULLS LAST, continent NULLS FIRST
