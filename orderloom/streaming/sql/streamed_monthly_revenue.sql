WITH latest AS (
    SELECT *
    FROM sales_feed
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, feed_id DESC) = 1
)
SELECT
    strftime(order_date, '%Y-%m') AS month,
    count(*) AS line_count,
    sum(quantity * unit_price) AS gross_revenue,
    sum(quantity * unit_price * (1 - discount_perc * 0.01)) AS net_revenue
FROM latest
WHERE order_date IS NOT NULL
GROUP BY ALL
