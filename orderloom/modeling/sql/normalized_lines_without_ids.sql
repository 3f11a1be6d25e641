WITH products AS (
    SELECT product_id, product_name, sub_category, category, unit_price, unit_manufacturing_cost
    FROM staged_sales
    WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY row_id, product_name, sub_category, category, unit_price, unit_manufacturing_cost
    ) = 1
)
SELECT
    order_id, order_date, ship_date, ship_mode, order_priority, customer_segment,
    line.product_id, quantity, discount_perc, unit_shipping_cost, city, state, country, continent,
    products.* EXCLUDE (product_id)
FROM staged_sales AS line
LEFT JOIN products ON products.product_id = line.product_id
WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL
    AND (line.product_id IS NULL OR products.product_id IS NOT NULL)
