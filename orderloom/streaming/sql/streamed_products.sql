SELECT product_id, product_name, sub_category, category, unit_price, unit_manufacturing_cost, false AS is_new
FROM wh_product
LEFT JOIN wh_sub_category USING (sub_category_id)
LEFT JOIN wh_category USING (category_id)
UNION ALL
SELECT product_id, product_name, sub_category, category, unit_price, unit_manufacturing_cost, true
FROM sales_feed
ANTI JOIN wh_product USING (product_id)
WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_id) = 1
