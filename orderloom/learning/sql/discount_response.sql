WITH points AS (
    SELECT category, quantity AS q, CAST(discount_perc AS DOUBLE) AS d, CAST(unit_price AS DOUBLE) AS p
    FROM staged_sales
    WHERE category IS NOT NULL AND quantity IS NOT NULL AND discount_perc IS NOT NULL AND unit_price IS NOT NULL
),
-- An effect is the slope on the part of its predictor that the other predictor does not explain.
parts AS (
    SELECT
        *,
        d - p * nullif(regr_slope(d, p) OVER same, 'nan') AS own_d,
        p - d * nullif(regr_slope(p, d) OVER same, 'nan') AS own_p
    FROM points
    WINDOW same AS (PARTITION BY category)
),
effects AS (
    SELECT category, regr_slope(q, own_d) AS discount_effect, regr_slope(q, own_p) AS price_effect
    FROM parts
    GROUP BY category
    HAVING min(d) < max(d) AND min(p) < max(p) AND var_pop(own_d) > 1e-12 * var_pop(d)
)
SELECT
    category,
    count(*) AS line_count,
    avg(q - discount_effect * d - price_effect * p) AS intercept,
    discount_effect,
    price_effect,
    stddev_pop(q - discount_effect * d - price_effect * p) AS rmse
FROM points
LEFT JOIN effects USING (category)
GROUP BY category, discount_effect, price_effect
