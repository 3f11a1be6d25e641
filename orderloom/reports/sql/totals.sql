SELECT
    sum(quantity * unit_price) AS total_gross_revenue,
    sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS total_net_revenue,
    sum(
        quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost)
    ) AS total_profit
FROM staged_sales
