SELECT
    row_id,
    order_id,
    order_priority,
    lower(trim(translate(order_priority, chr(13) || chr(10), ''), ' ')) AS priority_clean
FROM staged_sales
