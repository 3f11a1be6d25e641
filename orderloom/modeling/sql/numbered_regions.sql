SELECT
    row_number() OVER (ORDER BY city, state, country) AS location_id,
    city,
    state,
    country,
    first(continent ORDER BY row_id NULLS LAST, continent) FILTER (continent IS NOT NULL) AS continent,
    count(DISTINCT continent) AS continent_count
FROM raw_sales
WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
GROUP BY city, state, country
