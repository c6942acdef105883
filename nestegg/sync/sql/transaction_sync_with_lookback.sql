WITH written AS (
    SELECT * FROM ({{source_transactions}})
    WHERE greatest(updated_at, deleted_at) > ({{transaction_watermark}}) - INTERVAL 7 DAY
    EXCEPT
    SELECT * EXCLUDE (extracted_at) FROM raw_savingstransaction
)
SELECT *, {{run_time}} AS extracted_at FROM written
UNION ALL BY NAME
SELECT * FROM raw_savingstransaction ANTI JOIN written USING (txn_id)
