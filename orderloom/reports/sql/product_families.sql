WITH RECURSIVE items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM staged_sales
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
),
links AS (
    SELECT mine.product_id, other.product_id AS linked_id
    FROM items AS mine JOIN items AS other USING (order_id)
    GROUP BY ALL
    HAVING count(*) >= 3 AND count(*) * 10 >= max(greatest(mine.baskets, other.baskets))
),
reach AS (
    SELECT product_id, product_id AS reached_id FROM items
    UNION
    SELECT reach.product_id, linked_id FROM reach JOIN links ON links.product_id = reached_id
)
SELECT product_id, min(reached_id) AS family_id, count(*) AS family_size
FROM reach
GROUP BY product_id
