t.txn_id, {{user_key}} AS user_key, t.plan_id, t.amount, upper(t.currency) AS currency, lower(t.side) AS side, t.rate,
t.txn_timestamp, t.txn_timestamp::DATE AS transaction_date
