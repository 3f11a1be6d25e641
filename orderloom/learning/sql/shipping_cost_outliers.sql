WITH lines AS (
    SELECT *, ln(unit_price) AS x, ln(unit_shipping_cost) AS y
    FROM (SELECT * FROM staged_sales WHERE unit_price > 0 AND unit_shipping_cost > 0)
),
fits AS (
    SELECT ship_mode, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM lines
    GROUP BY ship_mode
    HAVING count(DISTINCT unit_price) > 1
)
SELECT row_id, order_id, ship_mode, unit_price, unit_shipping_cost, exp(a + b * x) AS expected_cost
FROM lines
JOIN fits USING (ship_mode)
WHERE unit_shipping_cost > 3 * expected_cost
