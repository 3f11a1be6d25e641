WITH lines AS (
    SELECT
        order_id,
        quantity * unit_shipping_cost AS shipping,
        avg(shipping) OVER () + 2 * stddev_pop(shipping) OVER () AS threshold
    FROM staged_sales
)
SELECT order_id, sum(shipping) AS total_shipping_cost
FROM lines
GROUP BY order_id
HAVING sum(shipping) > max(threshold)
