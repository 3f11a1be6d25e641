SELECT discount_perc AS discount, CAST(sum(quantity) AS BIGINT) AS total_order_volume
FROM wh_transaction
GROUP BY discount_perc
ORDER BY discount_perc NULLS FIRST
