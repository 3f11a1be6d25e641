WITH declared (place, column_name, kind, size) AS (
    VALUES
        (1, 'row_id', 'integer', 64), (2, 'order_id', 'text', 100), (3, 'order_date', 'date', NULL),
        (4, 'ship_date', 'date', NULL), (5, 'ship_mode', 'text', 100), (6, 'customer_segment', 'text', 150),
        (7, 'city', 'text', 100), (8, 'state', 'text', 100), (9, 'country', 'text', 100),
        (10, 'continent', 'text', 150), (11, 'product_id', 'text', 150), (12, 'category', 'text', 100),
        (13, 'sub_category', 'text', 100), (14, 'product_name', 'text', 255), (15, 'quantity', 'integer', 32),
        (16, 'unit_price', 'decimal', 10), (17, 'discount_perc', 'decimal', 5),
        (18, 'unit_manufacturing_cost', 'decimal', 10), (19, 'unit_shipping_cost', 'decimal', 10),
        (20, 'order_priority', 'text', 50)
),
records AS (
    SELECT
        regexp_replace(line_text, '"\r$', chr(13) || '"') AS record,
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
        len(fields) = 20 AND array_to_string(fields, ',') = record AS is_whole
    FROM sales_csv
    WHERE line_no > 1
),
texts AS (
    SELECT place, CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS text
    FROM (SELECT unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM records WHERE is_whole)
),
judged AS (
    SELECT
        column_name,
        text IS NULL OR text IN ('', '\N') OR CASE kind
            WHEN 'text' THEN length(text) <= size
            WHEN 'date' THEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                AND coalesce(year(try_strptime(text, '%m/%d/%Y')) > 0, false)
            WHEN 'integer' THEN regexp_full_match(text, '[+-]?\d+')
                AND if(size = 32, TRY_CAST(text AS INTEGER), TRY_CAST(text AS BIGINT)) IS NOT NULL
            ELSE regexp_full_match(text, '[+-]?\d+(\.\d+)?')
                AND coalesce(abs(TRY_CAST(text AS DECIMAL(38, 2))) < 10 ** (size - 2), false)
        END AS fits
    FROM declared
    LEFT JOIN texts USING (place)
)
SELECT column_name, count(*) FILTER (NOT fits) AS violation_count FROM judged GROUP BY column_name
UNION ALL
SELECT 'record', count(*) FROM records WHERE NOT is_whole
