SELECT
    category,
    CAST(year(order_date) AS INTEGER) AS year,
    sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS revenue
FROM wh_transaction
JOIN wh_product USING (product_id)
JOIN wh_sub_category USING (sub_category_id)
JOIN wh_category USING (category_id)
GROUP BY ALL
ORDER BY category NULLS FIRST, year NULLS FIRST
