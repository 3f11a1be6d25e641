SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_sold
FROM wh_transaction
JOIN wh_product USING (product_id)
GROUP BY product_name
ORDER BY total_sold DESC NULLS LAST, product_name NULLS FIRST
LIMIT 5
