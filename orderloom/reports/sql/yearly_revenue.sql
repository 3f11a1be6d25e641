SELECT
    category,
    CAST(year(order_date) AS INTEGER) AS year,
    sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS revenue,
    format('{:,.2f}', CAST(round(revenue, 2) AS DOUBLE)) AS revenue_text
FROM staged_sales
WHERE category IS NOT NULL
GROUP BY 1, 2
ORDER BY category, year NULLS FIRST
