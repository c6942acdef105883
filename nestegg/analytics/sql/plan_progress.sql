WITH entries AS (
    SELECT *, sum(signed_value) OVER (PARTITION BY plan_id ORDER BY txn_timestamp NULLS LAST) AS saved_by_then
    FROM ({{live_transactions}})
)
SELECT
    plan_id,
    p.amount AS target_amount,
    count(txn_id) AS transactions,
    coalesce(sum(signed_value), 0) AS saved_value,
    if(p.amount > 0, saved_value::DOUBLE / p.amount::DOUBLE, NULL) AS progress,
    min(txn_timestamp) FILTER (p.amount > 0 AND saved_by_then >= p.amount) AS reached_at
FROM raw_savings_plan AS p LEFT JOIN entries USING (plan_id)
WHERE p.deleted_at IS NULL
GROUP BY plan_id, p.amount
