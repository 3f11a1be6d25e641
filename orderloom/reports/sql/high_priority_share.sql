WITH counts AS (
    SELECT
        count(*) FILTER (lower(trim(translate(order_priority, chr(13) || chr(10), ''), ' ')) = 'high') AS high,
        nullif(count(*), 0) AS lines
    FROM staged_sales
)
SELECT
    CAST((20000 * high + lines) // (2 * lines) * 0.01 AS DECIMAL(5, 2)) AS high_priority_pct,
    high_priority_pct || '%' AS high_priority_text
FROM counts
