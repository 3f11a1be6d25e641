WITH valued AS (
    SELECT
        sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS net,
        nullif(count(order_id) OVER (), 0) AS identified
    FROM staged_sales
    GROUP BY order_id
)
SELECT
    CASE WHEN net < 100 THEN 'Low' WHEN net < 500 THEN 'Medium' ELSE 'High' END AS value_segment,
    count(*) AS order_count,
    CAST((20000 * order_count + identified) // (2 * identified) * 0.01 AS DECIMAL(5, 2)) AS percentage_of_orders
FROM valued
GROUP BY value_segment, identified
ORDER BY min(net) NULLS LAST
