WITH items AS (
    SELECT DISTINCT order_id, product_id FROM staged_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
twos AS (
    SELECT order_id, [base.product_id, added.product_id] AS members
    FROM items AS base JOIN items AS added USING (order_id)
    WHERE added.product_id > base.product_id
    QUALIFY count(*) OVER (PARTITION BY base.product_id, added.product_id) >= 5
),
threes AS (
    SELECT order_id, list_append(twos.members, product_id) AS members
    FROM twos JOIN items USING (order_id)
    WHERE product_id > twos.members[2]
    QUALIFY count(*) OVER (PARTITION BY twos.members, product_id) >= 5
),
fours AS (
    SELECT order_id, list_append(threes.members, product_id) AS members
    FROM threes JOIN items USING (order_id)
    WHERE product_id > threes.members[3]
    QUALIFY count(*) OVER (PARTITION BY threes.members, product_id) >= 5
)
SELECT
    members[1] AS product_1,
    members[2] AS product_2,
    members[3] AS product_3,
    members[4] AS product_4,
    CAST(len(members) AS INTEGER) AS bundle_size,
    count(*) AS order_count
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY members
