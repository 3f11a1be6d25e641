WITH flags AS (
    SELECT
        quantity * unit_price AS gross,
        quantity < 1 AS "quantity is not positive",
        unit_price < 0.01 AS "price is not positive",
        least(unit_manufacturing_cost, unit_shipping_cost) < 0 AS "a cost is negative",
        discount_perc < 0 OR discount_perc > 100 AS "discount is outside 0 to 100",
        order_date > ship_date AS "shipped before it was ordered",
        order_date < DATE '1970-01-02' AS "order date is a placeholder"
    -- A blank line keeps every finding in the result when there are no lines.
    FROM (SELECT * FROM staged_sales UNION ALL BY NAME SELECT NULL AS row_id)
)
SELECT finding, count(*) FILTER (applies) AS line_count, sum(gross) FILTER (applies) AS gross_revenue
FROM flags UNPIVOT INCLUDE NULLS (applies FOR finding IN (COLUMNS(* EXCLUDE (gross))))
GROUP BY finding
