SELECT
    ship_mode,
    sum(
        quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost)
    ) AS profit
FROM wh_transaction
JOIN wh_product USING (product_id)
GROUP BY ship_mode
ORDER BY profit DESC NULLS LAST, ship_mode NULLS FIRST
LIMIT 1
