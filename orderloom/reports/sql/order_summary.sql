SELECT
    order_id,
    min(order_date) AS order_date,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    sum(quantity * unit_price) AS gross_revenue,
    sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS net_revenue,
    sum(quantity * unit_shipping_cost) AS shipping_cost,
    sum(
        quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost)
    ) AS total_profit,
    CASE WHEN net_revenue < 100 THEN 'Low' WHEN net_revenue < 500 THEN 'Medium' ELSE 'High' END AS value_segment,
    coalesce(order_id IN (SELECT order_id FROM order_returns WHERE lower(returned) = 'yes'), false) AS is_returned
FROM staged_sales
WHERE order_id IS NOT NULL
GROUP BY order_id
