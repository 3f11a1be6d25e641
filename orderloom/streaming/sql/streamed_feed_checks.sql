SELECT
    CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_day,
    count(*) AS message_count,
    count(*) - count(product_id) AS null_product_count,
    count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM wh_product)) AS unknown_product_count
FROM (SELECT DISTINCT * FROM sales_feed)
GROUP BY sent_day
