WITH latest (table_name, last_update) AS (
    SELECT 'raw_users', max(extracted_at) FROM raw_users
    UNION ALL SELECT 'raw_savings_plan', max(extracted_at) FROM raw_savings_plan
    UNION ALL SELECT 'raw_savingstransaction', max(extracted_at) FROM raw_savingstransaction
)
SELECT *, epoch_us({{run_time}}) - epoch_us(last_update) AS staleness_micros FROM latest
