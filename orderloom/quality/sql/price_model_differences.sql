WITH lines AS (
    SELECT *, first_value(unit_price) OVER first_seen AS single_price
    FROM staged_sales
    WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
    WINDOW first_seen AS (PARTITION BY product_id ORDER BY row_id, product_name, sub_category, category, unit_price)
)
SELECT
    product_id,
    single_price,
    count(DISTINCT unit_price) AS price_count,
    sum(quantity * unit_price) AS line_gross,
    sum(quantity * single_price) AS single_gross,
    line_gross - single_gross AS difference
FROM lines
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
GROUP BY product_id, single_price
HAVING difference != 0
