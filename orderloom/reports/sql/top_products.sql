SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM staged_sales
WHERE product_id IS NOT NULL
GROUP BY product_id
ORDER BY total_quantity DESC NULLS LAST, product_id
LIMIT 5
