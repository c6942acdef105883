t.txn_id, t.plan_id, p.customer_uid AS user_id, t.amount, lower(t.side) AS side, upper(t.currency) AS currency, t.rate,
t.txn_timestamp, t.updated_at, t.deleted_at, t.deleted_at IS NOT NULL AS is_deleted
