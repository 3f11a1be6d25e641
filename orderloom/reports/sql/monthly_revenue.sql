SELECT strftime(order_date, '%Y-%m') AS month, sum(quantity * unit_price) AS gross_revenue
FROM staged_sales
WHERE order_date BETWEEN DATE '2015-01-01' AND DATE '2015-12-31'
GROUP BY ALL
ORDER BY month
