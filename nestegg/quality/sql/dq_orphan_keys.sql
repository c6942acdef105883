WITH orphans (child_table, missing_key, extracted_at) AS (
    SELECT 'raw_savingstransaction', plan_id, extracted_at
    FROM raw_savingstransaction ANTI JOIN raw_savings_plan USING (plan_id)
    UNION ALL
    SELECT 'raw_savings_plan', customer_uid, extracted_at
    FROM raw_savings_plan ANTI JOIN raw_users ON uid = customer_uid
)
SELECT child_table, missing_key, count(*) AS n_records, min(extracted_at) AS first_extracted_at
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
