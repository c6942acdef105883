WITH
    users_control AS (
        SELECT last_extracted_timestamp, last_extraction_status, records_extracted
        FROM cdc_metadata WHERE source_name = 'mongodb_users'
        UNION ALL
        SELECT {{epoch}}, 'never_run', 0 WHERE 'mongodb_users' NOT IN (SELECT source_name FROM cdc_metadata)
    ),
    runs (source_name, previous_watermark, fetched, inserted, updated, unchanged) AS (
        SELECT
            'mongodb_users', (SELECT coalesce(last_extracted_timestamp, {{epoch}}) FROM users_control),
            (SELECT count(*) FROM user_documents), count(*) FILTER (action = 'insert'),
            count(*) FILTER (action = 'update'), count(*) FILTER (action = 'unchanged')
        FROM ({{classified_users}})
        UNION ALL
        SELECT 'postgres_savings_plan', ({{plan_watermark}}), count(*), count(*) - count(r.plan_id), count(r.plan_id), 0
        FROM ({{changed_plans}}) AS c LEFT JOIN raw_savings_plan AS r ON r.plan_id = c.plan_id
        UNION ALL
        SELECT
            'postgres_savingstransaction', ({{transaction_watermark}}),
            count(*), count(*) - count(r.txn_id), count(r.txn_id), 0
        FROM ({{changed_transactions}}) AS c LEFT JOIN raw_savingstransaction AS r ON r.txn_id = c.txn_id
    )
SELECT
    * EXCLUDE (idle),
    fetched - inserted - updated - unchanged AS skipped,
    if(idle, (SELECT last_extracted_timestamp FROM users_control), {{run_time}}) AS last_extracted_timestamp,
    if(idle, (SELECT last_extraction_status FROM users_control), 'success') AS last_extraction_status,
    if(idle, (SELECT records_extracted FROM users_control), fetched) AS records_extracted
FROM (SELECT *, source_name = 'mongodb_users' AND fetched = 0 AS idle FROM runs)
