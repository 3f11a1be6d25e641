WITH places AS (SELECT city, state, country, continent FROM staged_sales GROUP BY ALL),
keys (check_name, key_1, key_2, key_3) AS (
    SELECT 'region', city, state, country FROM places WHERE state IS NOT NULL AND country IS NOT NULL
    UNION ALL
    SELECT 'city', city, NULL, NULL FROM places
    UNION ALL
    SELECT 'fact', CAST(row_id AS VARCHAR), NULL, NULL FROM staged_sales
    UNION ALL
    SELECT 'product', product_id, NULL, NULL FROM staged_sales GROUP BY product_id, product_name
    UNION ALL
    SELECT 'sub_category', sub_category, NULL, NULL FROM staged_sales GROUP BY sub_category, category
)
SELECT *, count(*) AS row_count
FROM keys
WHERE key_1 IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
