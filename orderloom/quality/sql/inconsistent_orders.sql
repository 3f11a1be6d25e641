WITH texts AS (
    SELECT order_id, CAST(order_date AS VARCHAR) AS order_date, ship_mode, customer_segment, city, continent
    FROM staged_sales
    WHERE order_id IS NOT NULL
)
SELECT order_id, attribute, min(text) AS least_value, max(text) AS greatest_value
FROM (UNPIVOT texts ON COLUMNS(* EXCLUDE (order_id)) INTO NAME attribute VALUE text)
GROUP BY order_id, attribute
HAVING count(DISTINCT text) > 1
