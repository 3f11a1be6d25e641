SELECT
    product_id,
    first(product_name ORDER BY row_id NULLS LAST, product_name) FILTER (product_name IS NOT NULL) AS product_name,
    count(DISTINCT product_name) AS name_count
FROM staged_sales
WHERE product_id IS NOT NULL
GROUP BY product_id
