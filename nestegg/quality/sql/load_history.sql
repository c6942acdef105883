WITH loaded (table_name, extracted_at, changed_at) AS (
    SELECT 'raw_users', extracted_at, NULL FROM raw_users
    UNION ALL SELECT 'raw_savings_plan', extracted_at, greatest(updated_at, deleted_at) FROM raw_savings_plan
    UNION ALL SELECT 'raw_savingstransaction', extracted_at, greatest(updated_at, deleted_at)
    FROM raw_savingstransaction
)
SELECT
    table_name,
    load_date,
    count(*) AS row_count,
    (load_date - lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date))::INTEGER AS days_since_previous,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_lag_micros,
    max(wait) AS max_lag_micros
FROM (SELECT *, extracted_at::DATE AS load_date, epoch_us(extracted_at) - epoch_us(changed_at) AS wait FROM loaded)
WHERE load_date IS NOT NULL
GROUP BY table_name, load_date
