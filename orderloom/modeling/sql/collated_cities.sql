-- Stripping accents and case stands in for the Unicode collation. They differ on letters like ß and ø.
SELECT
    city,
    state,
    country,
    continent,
    count(DISTINCT city) OVER same_city AS spelling_count,
    count(*) OVER same_city AS line_count
FROM staged_sales
WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL
WINDOW same_city AS (PARTITION BY lower(strip_accents(city)))
QUALIFY row_number() OVER (same_city ORDER BY row_id NULLS LAST, city, state, country, continent) = 1
