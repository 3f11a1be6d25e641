SELECT city, state, country, continent
FROM staged_sales
WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city ORDER BY row_id NULLS LAST, state, country, continent) = 1
