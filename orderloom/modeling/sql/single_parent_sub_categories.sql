WITH parents AS (
    SELECT
        sub_category,
        first(category ORDER BY row_id NULLS LAST, category) FILTER (category IS NOT NULL) AS parent
    FROM staged_sales
    GROUP BY sub_category
)
SELECT
    sub_category,
    parent AS category,
    count(DISTINCT staged_sales.category) AS parent_count,
    count(*) FILTER (staged_sales.category != parent) AS stray_lines
FROM staged_sales
JOIN parents USING (sub_category)
GROUP BY sub_category, parent
