WITH cities AS (
    SELECT
        city,
        CAST(sum(quantity * unit_price) * 100 AS HUGEINT) AS cents,
        nullif(count(DISTINCT order_id), 0) AS orders
    FROM staged_sales
    WHERE city IS NOT NULL
    GROUP BY city
)
SELECT
    city,
    cents / (100 * orders) AS revenue_per_order,
    format('{:,.2f}', sign(cents) * ((2 * abs(cents) + orders) // (2 * orders)) / 100) AS revenue_per_order_text
FROM cities
ORDER BY revenue_per_order DESC NULLS LAST, city
LIMIT 1
