WITH names AS (
    SELECT 'product' AS dimension, product_name AS name FROM raw_sales
    UNION SELECT 'category', category FROM raw_sales
    UNION SELECT 'sub_category', sub_category FROM raw_sales
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY name) AS id, name
FROM names
WHERE name IS NOT NULL
