SELECT
    customer_segment,
    avg(
        quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost)
    ) AS avg_profit
FROM wh_transaction
JOIN wh_product USING (product_id)
GROUP BY customer_segment
