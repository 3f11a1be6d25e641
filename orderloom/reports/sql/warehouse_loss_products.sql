WITH names AS (
    SELECT
        product_name,
        sum(
            quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost)
        ) AS total_profit
    FROM wh_transaction
    JOIN wh_product USING (product_id)
    GROUP BY product_name
)
SELECT * FROM names WHERE total_profit < 0 ORDER BY total_profit, product_name NULLS FIRST
