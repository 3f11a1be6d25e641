WITH levels AS (
    SELECT
        discount_perc,
        CAST(sum(unit_price) * 100 AS HUGEINT) AS cents,
        count(unit_price) AS prices,
        CAST(sum(quantity) AS BIGINT) AS order_volume
    FROM staged_sales
    GROUP BY discount_perc
)
SELECT
    discount_perc,
    CAST(sign(cents) * ((2 * abs(cents) + prices) // (2 * prices)) * 0.01 AS DECIMAL(10, 2)) AS avg_unit_price,
    order_volume
FROM levels
ORDER BY discount_perc NULLS FIRST
LIMIT 25
