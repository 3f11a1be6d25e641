WITH lines AS (
    SELECT category, discount_perc, quantity FROM staged_sales WHERE discount_perc IS NOT NULL AND quantity IS NOT NULL
),
scoped AS (
    SELECT * FROM lines WHERE category IS NOT NULL
    UNION ALL SELECT NULL, discount_perc, quantity FROM lines
    UNION ALL SELECT NULL, NULL, NULL
),
over_lines AS (
    SELECT category, count(quantity) AS line_count, corr(discount_perc, quantity) AS r FROM scoped GROUP BY category
),
over_levels AS (
    SELECT category, count(discount_perc) AS level_count, corr(discount_perc, units) AS r
    FROM (SELECT category, discount_perc, sum(quantity) AS units FROM scoped GROUP BY ALL)
    GROUP BY category
)
SELECT
    over_lines.category,
    line_count,
    level_count,
    CASE WHEN isfinite(over_lines.r) THEN over_lines.r END AS line_correlation,
    CASE WHEN isfinite(over_levels.r) THEN over_levels.r END AS level_correlation
FROM over_lines
JOIN over_levels ON over_lines.category IS NOT DISTINCT FROM over_levels.category
