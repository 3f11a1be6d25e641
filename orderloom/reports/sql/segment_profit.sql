SELECT
    customer_segment,
    avg(
        quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost)
    ) AS avg_profit
FROM staged_sales
GROUP BY customer_segment
