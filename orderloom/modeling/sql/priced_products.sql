WITH lines AS (
    SELECT *, dense_rank() OVER (ORDER BY category, sub_category NULLS FIRST) AS sub_category_id
    FROM staged_sales
    WHERE category IS NOT NULL
)
SELECT product_id, product_name, sub_category_id, sub_category, category, unit_price, unit_manufacturing_cost
FROM lines
WHERE product_id IS NOT NULL AND sub_category IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY row_id, product_name, sub_category, category, unit_price, unit_manufacturing_cost
) = 1
