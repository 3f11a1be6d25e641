-- Stripping accents and case stands in for the Unicode collation. They differ on letters like ß and ø.
WITH lines AS (
    SELECT city, lower(strip_accents(order_id)) AS order_key, quantity * unit_price AS gross
    FROM staged_sales
    WHERE city IS NOT NULL
),
listed AS (SELECT lower(strip_accents(order_id)) FROM order_returns)
SELECT
    min(city) AS city,
    count(DISTINCT order_key) AS total_orders,
    count(DISTINCT order_key) FILTER (order_key IN (SELECT * FROM listed)) AS returned_orders,
    sum(gross) AS gross_revenue,
    gross_revenue / nullif(total_orders, 0) AS revenue_per_order
FROM lines
GROUP BY lower(strip_accents(lines.city))
