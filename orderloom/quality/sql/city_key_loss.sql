WITH lines AS (
    SELECT
        *,
        first_value(state) OVER first_seen AS kept_state,
        first_value(country) OVER first_seen AS kept_country,
        first_value(continent) OVER first_seen AS kept_continent
    FROM staged_sales
    WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL AND continent IS NOT NULL
    WINDOW first_seen AS (PARTITION BY city ORDER BY row_id NULLS LAST, state, country, continent)
)
SELECT
    city, state, country, continent, kept_state, kept_country, kept_continent,
    count(*) AS line_count,
    sum(quantity * unit_price) AS gross_revenue
FROM lines
WHERE (state, country, continent) != (kept_state, kept_country, kept_continent)
GROUP BY ALL
