SELECT
    order_id,
    sum(quantity * unit_price) AS order_value,
    CASE WHEN order_value < 100 THEN 'Low' WHEN order_value <= 500 THEN 'Medium' ELSE 'High' END AS value_segment
FROM wh_transaction
JOIN wh_product USING (product_id)
GROUP BY order_id
