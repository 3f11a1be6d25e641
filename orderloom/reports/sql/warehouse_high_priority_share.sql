WITH counts AS (
    SELECT
        sum(CAST(lower(translate(trim(order_priority, ' '), chr(13), '')) = 'high' AS INTEGER)) AS high,
        nullif(count(*), 0) AS lines
    FROM wh_transaction
)
SELECT CAST((20000 * high + lines) // (2 * lines) * 0.01 AS DECIMAL(5, 2)) || '%' AS high_priority_percent
FROM counts
