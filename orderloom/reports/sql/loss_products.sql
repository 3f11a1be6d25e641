WITH products AS (
    SELECT
        product_id,
        sum(
            quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost)
        ) AS total_profit
    FROM staged_sales
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT * FROM products WHERE total_profit < 0
