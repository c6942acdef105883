WITH
    truth AS (
        {{source_transactions}}
        UNION ALL BY NAME
        SELECT * EXCLUDE (extracted_at) REPLACE (coalesce(deleted_at, {{run_time}}) AS deleted_at)
        FROM raw_savingstransaction ANTI JOIN savingstransaction USING (txn_id)
        WHERE EXISTS (FROM savingstransaction)
    ),
    healed AS (FROM truth EXCEPT SELECT * EXCLUDE (extracted_at) FROM raw_savingstransaction)
SELECT *, {{run_time}} AS extracted_at FROM healed
UNION ALL BY NAME
SELECT * FROM raw_savingstransaction ANTI JOIN healed USING (txn_id)
