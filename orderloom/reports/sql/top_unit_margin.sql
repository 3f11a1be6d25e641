WITH units AS (
    SELECT *, unit_price * (1 - discount_perc * 0.01) AS unit_net
    FROM staged_sales
    WHERE sub_category IS NOT NULL
)
SELECT
    sub_category,
    sum(unit_net - unit_manufacturing_cost - unit_shipping_cost) / nullif(sum(unit_net), 0) AS profit_margin
FROM units
GROUP BY sub_category
ORDER BY profit_margin DESC NULLS LAST, sub_category
LIMIT 1
