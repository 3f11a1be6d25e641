WITH years AS (
    SELECT
        category,
        CAST(year(order_date) AS INTEGER) AS year,
        sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS revenue
    FROM staged_sales
    WHERE category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    later.*,
    earlier.revenue AS prior_revenue,
    100 * (later.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS growth_pct
FROM years AS later
LEFT JOIN years AS earlier ON earlier.category = later.category AND earlier.year = later.year - 1
