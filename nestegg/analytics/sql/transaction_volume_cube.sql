SELECT
    grouping(month) = 1 AS all_months, grouping(state_code) = 1 AS all_states, grouping(plan_type) = 1 AS all_types,
    month, state_code, plan_type,
    count(*) AS transactions, count(DISTINCT uid) AS users, coalesce(sum(naira_value), 0) AS gross_value
FROM (
    SELECT
        date_trunc('month', t.txn_timestamp)::DATE AS month, upper(trim(u.state, ' ')) AS state_code,
        p.product_type AS plan_type, u.uid, {{naira_value}} AS naira_value
    FROM raw_savingstransaction AS t {{raw_owner_joins}}
    WHERE t.deleted_at IS NULL
)
GROUP BY CUBE (month, state_code, plan_type)
HAVING count(*) > 0
