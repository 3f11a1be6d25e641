WITH days AS (
    SELECT product_id, order_date, unit_price, unit_manufacturing_cost,
        sum(count(*)) OVER same_day AS lines, sum(sum(quantity)) OVER same_day AS units
    FROM staged_sales
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
        AND unit_price IS NOT NULL AND unit_manufacturing_cost IS NOT NULL
    GROUP BY product_id, order_date, unit_price, unit_manufacturing_cost
    WINDOW same_day AS (PARTITION BY product_id, order_date)
    QUALIFY row_number() OVER (
        PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price, unit_manufacturing_cost) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
        - row_number() OVER (PARTITION BY product_id, unit_price, unit_manufacturing_cost ORDER BY order_date) AS run
    FROM days
)
SELECT product_id, min(order_date) AS valid_from,
    lead(min(order_date)) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS valid_to,
    unit_price, unit_manufacturing_cost, sum(lines)::BIGINT AS line_count,
    sum(units)::DECIMAL(27, 0) * unit_price AS gross_revenue
FROM runs
GROUP BY product_id, unit_price, unit_manufacturing_cost, run
