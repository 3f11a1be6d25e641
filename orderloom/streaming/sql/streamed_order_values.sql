WITH latest AS (
    SELECT *
    FROM sales_feed
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, feed_id DESC) = 1
)
SELECT
    order_id,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS order_value,
    CASE WHEN order_value < 100 THEN 'Low' WHEN order_value < 500 THEN 'Medium' ELSE 'High' END AS value_segment
FROM latest
WHERE order_id IS NOT NULL
GROUP BY order_id
