SELECT *, CASE WHEN old_user_key IS NULL THEN 'late' WHEN new_user_key IS NULL THEN 'lost' ELSE 'stale' END AS reason
FROM (
    SELECT fact.txn_id, fact.user_key AS old_user_key, {{user_key}} AS new_user_key
    FROM ({{raw_fact}}) AS fact
    LEFT JOIN ({{synced_plans}}) AS p USING (plan_id)
    LEFT JOIN ({{synced_users}}) AS u ON u.uid = p.customer_uid
)
WHERE old_user_key IS DISTINCT FROM new_user_key
