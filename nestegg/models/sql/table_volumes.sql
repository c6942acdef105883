WITH counts (table_name, total_rows, deleted_rows) AS (
    SELECT 'savings_plan', count(*), count(deleted_at) FROM savings_plan
    UNION ALL SELECT 'savingstransaction', count(*), count(deleted_at) FROM savingstransaction
    UNION ALL SELECT 'raw_savings_plan', count(*), count(deleted_at) FROM raw_savings_plan
    UNION ALL SELECT 'raw_savingstransaction', count(*), count(deleted_at) FROM raw_savingstransaction
)
SELECT table_name, total_rows, total_rows - deleted_rows AS active_rows, deleted_rows FROM counts
