SELECT * FROM raw_savingstransaction
UNION ALL BY NAME
SELECT *, {{run_time}} AS extracted_at FROM ({{source_transactions}}) ANTI JOIN raw_savingstransaction USING (txn_id)
