SELECT
    CAST(year(order_date) AS INTEGER) AS order_year,
    count(*) AS row_count,
    count(DISTINCT order_id) AS order_count,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    sum(quantity * unit_price) AS gross_revenue
FROM staged_sales
GROUP BY ALL
