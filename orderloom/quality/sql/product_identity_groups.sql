WITH RECURSIVE namings AS (SELECT DISTINCT product_id, product_name FROM staged_sales WHERE product_id IS NOT NULL),
reach AS (
    SELECT product_id, product_id AS reached_id FROM namings
    UNION
    SELECT reach.product_id, namesake.product_id
    FROM reach
    JOIN namings ON namings.product_id = reached_id
    JOIN namings AS namesake USING (product_name)
)
SELECT
    reach.product_id,
    min(reached_id) AS group_id,
    count(DISTINCT reached_id) AS id_count,
    count(DISTINCT product_name) AS name_count
FROM reach
JOIN namings ON namings.product_id = reached_id
GROUP BY reach.product_id
