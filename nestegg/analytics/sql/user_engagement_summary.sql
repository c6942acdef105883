WITH live_plans AS (SELECT * FROM raw_savings_plan WHERE deleted_at IS NULL)
SELECT
    uid AS user_id,
    (SELECT count(*) FROM live_plans WHERE customer_uid = uid) AS plans,
    (SELECT count(*) FROM live_plans WHERE customer_uid = uid AND status = 'active') AS active_plans,
    count(txn_id) AS transactions,
    count(DISTINCT date_day) AS active_days,
    min(txn_timestamp) AS first_txn_at,
    max(txn_timestamp) AS last_txn_at,
    coalesce(sum(naira_value) FILTER (side = 'buy'), 0) AS buy_value,
    coalesce(sum(naira_value) FILTER (side = 'sell'), 0) AS sell_value,
    (DATE '2025-06-01' - max(date_day))::INTEGER AS days_inactive
FROM raw_users LEFT JOIN ({{live_transactions}}) AS live ON live.user_id = uid
GROUP BY uid
