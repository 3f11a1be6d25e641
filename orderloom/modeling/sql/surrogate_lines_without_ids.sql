WITH regions AS (
    SELECT
        city,
        state,
        country,
        first(continent ORDER BY row_id NULLS LAST, continent) FILTER (continent IS NOT NULL) AS continent
    FROM raw_sales
    GROUP BY ALL
),
lines AS (
    SELECT *, quantity * (unit_price * (1 - discount_pct) - unit_manufacturing_cost - unit_shipping_cost) AS earned
    FROM raw_sales
)
SELECT
    order_id, order_date, ship_date, ship_mode AS shipping_mode, customer_segment AS segment,
    product_id AS product_id_original, order_priority,
    quantity, unit_price, discount_pct, unit_manufacturing_cost, unit_shipping_cost,
    TRY_CAST(round(earned, 2) AS DECIMAL(12, 2)) AS profit,
    product_name, category, sub_category,
    regions.*
FROM lines
LEFT JOIN regions ON regions.city = lines.city AND regions.state = lines.state AND regions.country = lines.country
