SELECT
    {{staged_columns}},
    t.txn_timestamp::DATE AS date_day,
    date_trunc('month', t.txn_timestamp)::DATE AS month,
    {{naira_value}} AS naira_value,
    {{signed_value}} AS signed_value
FROM raw_savingstransaction AS t
LEFT JOIN raw_savings_plan AS p USING (plan_id)
WHERE t.deleted_at IS NULL
