SELECT
    ship_mode,
    sum(
        quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost)
    ) AS total_profit,
    format('{:,.2f}', CAST(round(total_profit, 2) AS DOUBLE)) AS total_profit_text
FROM staged_sales
GROUP BY ship_mode
ORDER BY total_profit DESC NULLS LAST, ship_mode NULLS FIRST
LIMIT 1
