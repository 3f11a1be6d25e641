SELECT
    sub_category,
    sum(quantity * (unit_price - unit_manufacturing_cost)) / nullif(sum(quantity * unit_price), 0) AS profit_margin
FROM wh_transaction
JOIN wh_product USING (product_id)
JOIN wh_sub_category USING (sub_category_id)
GROUP BY sub_category
ORDER BY profit_margin DESC NULLS LAST, sub_category NULLS FIRST
LIMIT 1
