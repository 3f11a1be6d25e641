WITH valued AS (
    SELECT order_id, sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS net
    FROM staged_sales
    GROUP BY order_id
)
SELECT order_id, CASE WHEN net < 100 THEN 'Low' WHEN net < 500 THEN 'Medium' ELSE 'High' END AS value_segment
FROM valued
