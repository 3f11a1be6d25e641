WITH lines AS (SELECT DISTINCT * FROM staged_sales)
SELECT * REPLACE (
    max(state) OVER same_city AS state,
    max(country) OVER same_city AS country,
    max(continent) OVER same_city AS continent,
    first_value(product_name) OVER first_name AS product_name
)
FROM lines
WINDOW
    same_city AS (PARTITION BY city),
    first_name AS (PARTITION BY product_id ORDER BY product_name IS NULL, row_id NULLS LAST, product_name),
    first_parent AS (PARTITION BY sub_category ORDER BY category IS NULL, row_id NULLS LAST, category)
QUALIFY count(row_id) OVER (PARTITION BY row_id) = 1
    AND city IS NOT NULL
    AND product_id IS NOT NULL
    AND sub_category IS NOT NULL
    AND category = first_value(category) OVER first_parent
