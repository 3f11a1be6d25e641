WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY line) AS copy,
        count(DISTINCT line) OVER (PARTITION BY row_id) AS versions,
        first_value(category) OVER first_parent AS parent
    FROM staged_sales AS line
    WINDOW first_parent AS (PARTITION BY sub_category ORDER BY category IS NULL, row_id NULLS LAST, category)
)
SELECT
    CASE
        WHEN row_id IS NULL THEN 'row_id is missing'
        WHEN versions > 1 THEN 'row_id is shared by different lines'
        WHEN city IS NULL THEN 'city is missing'
        WHEN product_id IS NULL THEN 'product_id is missing'
        WHEN category IS NULL THEN 'category is missing'
        WHEN sub_category IS NULL THEN 'sub_category is missing'
        WHEN category != parent THEN 'category is not the parent of sub_category'
        WHEN copy > 1 THEN 'copy of a line in the fact'
    END AS reason,
    count(*) AS line_count,
    sum(quantity * unit_price) AS gross_revenue
FROM numbered
WHERE reason IS NOT NULL
GROUP BY reason
