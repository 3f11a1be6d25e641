WITH unseen AS (
    SELECT city, state, country, continent
    FROM sales_feed
    WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL
    EXCEPT
    SELECT city, state, country, continent FROM wh_location
),
stored AS (SELECT greatest(max(location_id), 0) AS last_id FROM wh_location)
SELECT *, false AS is_new FROM wh_location
UNION ALL
SELECT (SELECT last_id FROM stored) + row_number() OVER (ORDER BY city, state, country, continent), *, true FROM unseen
