WITH known_orders AS (
    SELECT order_id FROM staged_sales UNION SELECT order_id FROM sales_feed UNION SELECT order_id FROM wh_transaction
),
orphans (check_name, key_value) AS (
    SELECT 'transaction_location', CAST(location_id AS VARCHAR)
    FROM wh_transaction ANTI JOIN wh_location USING (location_id)
    UNION ALL
    SELECT 'transaction_product', product_id
    FROM wh_transaction ANTI JOIN wh_product USING (product_id)
    UNION ALL
    SELECT 'product_sub_category', CAST(sub_category_id AS VARCHAR)
    FROM wh_product ANTI JOIN wh_sub_category USING (sub_category_id)
    UNION ALL
    SELECT 'sub_category_category', CAST(category_id AS VARCHAR)
    FROM wh_sub_category ANTI JOIN wh_category USING (category_id)
    UNION ALL
    SELECT 'return_order', order_id
    FROM order_returns ANTI JOIN known_orders USING (order_id)
)
SELECT *, count(*) AS row_count
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY ALL
