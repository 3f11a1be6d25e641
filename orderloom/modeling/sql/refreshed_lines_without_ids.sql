WITH latest AS (
    SELECT *
    FROM sales_feed
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, feed_id DESC) = 1
),
products AS (
    SELECT product_id, product_name, sub_category, category, unit_price, unit_manufacturing_cost
    FROM wh_product
    LEFT JOIN wh_sub_category USING (sub_category_id)
    LEFT JOIN wh_category USING (category_id)
    UNION ALL
    SELECT product_id, product_name, sub_category, category, unit_price, unit_manufacturing_cost
    FROM latest
    ANTI JOIN wh_product USING (product_id)
    WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY product_id)
),
lines AS (
    SELECT * EXCLUDE (transaction_id, location_id), false AS appended
    FROM wh_transaction
    LEFT JOIN wh_location USING (location_id)
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (feed_id, sent_at, row_id, product_name, sub_category, category, unit_price, unit_manufacturing_cost),
        true AS appended
    FROM latest
    WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
)
SELECT lines.* EXCLUDE (appended), products.* EXCLUDE (product_id), appended
FROM lines
LEFT JOIN products ON products.product_id = lines.product_id
