WITH latest AS (
    SELECT *
    FROM sales_feed
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, feed_id DESC) = 1
)
SELECT *, 'kept' AS merge_action FROM staged_sales ANTI JOIN latest USING (row_id)
UNION ALL
SELECT * EXCLUDE (feed_id, sent_at), 'updated' FROM latest SEMI JOIN staged_sales USING (row_id)
UNION ALL
SELECT * EXCLUDE (feed_id, sent_at), 'inserted' FROM latest ANTI JOIN staged_sales USING (row_id)
