WITH counts AS (
    SELECT 'staged_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM staged_sales
    UNION ALL BY NAME
    SELECT 'raw_sales' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_sales
    UNION ALL BY NAME
    SELECT 'order_returns' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_returns
    UNION ALL BY NAME
    SELECT 'wh_transaction' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM wh_transaction
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
