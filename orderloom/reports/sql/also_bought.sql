WITH items AS (
    SELECT DISTINCT order_id, product_id FROM staged_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
holders AS (SELECT product_id, count(*) AS baskets FROM items GROUP BY product_id),
pairs AS (
    SELECT mine.product_id, other.product_id AS companion_id, count(*) AS together
    FROM items AS mine
    JOIN items AS other USING (order_id)
    WHERE mine.product_id != other.product_id
    GROUP BY ALL
)
SELECT
    pairs.product_id,
    CAST(row_number() OVER ranking AS INTEGER) AS companion_rank,
    companion_id,
    together AS times_bought_together,
    together / mine.baskets AS confidence,
    together / mine.baskets / (other.baskets / (SELECT count(DISTINCT order_id) FROM items)) AS lift
FROM pairs
JOIN holders AS mine ON mine.product_id = pairs.product_id
JOIN holders AS other ON other.product_id = companion_id
WINDOW ranking AS (PARTITION BY pairs.product_id ORDER BY together DESC, companion_id)
QUALIFY companion_rank <= 3
