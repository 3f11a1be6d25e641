WITH counts AS (
    SELECT count(*) FILTER (products > 1) AS several, nullif(count(*), 0) AS orders
    FROM (SELECT count(DISTINCT product_id) AS products FROM staged_sales GROUP BY order_id)
)
SELECT
    CAST((20000 * several + orders) // (2 * orders) * 0.01 AS DECIMAL(5, 2)) AS multi_product_order_pct,
    multi_product_order_pct || '%' AS multi_product_text
FROM counts
