WITH seen (stage, table_name, source_name, row_count, last_extracted_at) AS (
    SELECT 'stopped', 'raw_savings_plan', 'postgres_savings_plan', count(*), max(extracted_at) FROM raw_savings_plan
    UNION ALL
    SELECT 'stopped', 'raw_savingstransaction', 'postgres_savingstransaction', count(*), max(extracted_at)
    FROM raw_savingstransaction
    UNION ALL
    SELECT
        'restarted', 'raw_savings_plan', 'postgres_savings_plan',
        count(*), max(if(c.plan_id IS NULL, r.extracted_at, {{run_time}} + INTERVAL 1 HOUR))
    FROM raw_savings_plan AS r FULL JOIN ({{changed_plans}}) AS c ON c.plan_id = r.plan_id
    UNION ALL
    SELECT
        'restarted', 'raw_savingstransaction', 'postgres_savingstransaction',
        count(*), max(if(c.txn_id IS NULL, r.extracted_at, {{run_time}} + INTERVAL 1 HOUR))
    FROM raw_savingstransaction AS r FULL JOIN ({{changed_transactions}}) AS c ON c.txn_id = r.txn_id
)
SELECT
    stage, table_name, row_count, last_extracted_at,
    CASE
        WHEN stage = 'stopped' THEN control.last_extracted_timestamp
        WHEN control.source_name IS NOT NULL THEN {{run_time}} + INTERVAL 1 HOUR
    END AS watermark
FROM seen LEFT JOIN cdc_metadata AS control ON control.source_name = seen.source_name
