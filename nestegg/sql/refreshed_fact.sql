SELECT {{fact_columns}}
FROM ({{synced_transactions}}) AS t
LEFT JOIN ({{synced_plans}}) AS p USING (plan_id)
LEFT JOIN ({{synced_users}}) AS u ON u.uid = p.customer_uid
WHERE t.deleted_at IS NULL
