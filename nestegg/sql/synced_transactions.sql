SELECT *, {{run_time}} AS extracted_at FROM ({{changed_transactions}})
UNION ALL BY NAME
SELECT * FROM raw_savingstransaction ANTI JOIN ({{changed_transactions}}) USING (txn_id)
