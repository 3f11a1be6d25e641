SELECT
    row_number() OVER (
        ORDER BY city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, continent NULLS FIRST
    ) AS location_id,
    *
FROM (SELECT city, state, country, continent FROM staged_sales GROUP BY ALL)
