SELECT * EXCLUDE (change_id, captured_at), captured_at AS extracted_at FROM ({{last_transaction_changes}})
UNION ALL BY NAME
SELECT * FROM raw_savingstransaction ANTI JOIN transaction_changes USING (txn_id)
