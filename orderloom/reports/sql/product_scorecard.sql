WITH lines AS (
    SELECT
        *,
        quantity * (unit_price * (1 - discount_perc * 0.01) - unit_manufacturing_cost - unit_shipping_cost) AS profit,
        coalesce(order_id IN (SELECT order_id FROM order_returns WHERE lower(returned) = 'yes'), false) AS is_returned
    FROM staged_sales
    WHERE product_id IS NOT NULL
)
SELECT
    product_id,
    CAST(sum(quantity) AS BIGINT) AS units,
    rank() OVER (ORDER BY sum(quantity) DESC NULLS LAST) AS units_rank,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (is_returned) AS returned_orders,
    sum(profit) AS total_profit,
    sum(profit) FILTER (NOT is_returned) AS kept_profit
FROM lines
GROUP BY product_id
