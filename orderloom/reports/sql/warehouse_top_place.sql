SELECT
    location_id,
    city,
    state,
    country,
    sum(quantity * unit_price) / nullif(count(DISTINCT order_id), 0) AS revenue_per_order
FROM wh_transaction
JOIN wh_product USING (product_id)
JOIN wh_location USING (location_id)
GROUP BY ALL
ORDER BY revenue_per_order DESC NULLS LAST, location_id
LIMIT 1
