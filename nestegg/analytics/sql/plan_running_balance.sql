SELECT
    txn_id, plan_id, txn_timestamp,
    row_number() OVER ledger AS position,
    signed_value::DECIMAL(38, 4) AS signed_value,
    sum(signed_value) OVER ledger AS balance,
    sum(signed_value) OVER ledger < 0 AS is_overdrawn
FROM ({{live_transactions}})
WHERE plan_id IS NOT NULL AND txn_timestamp IS NOT NULL
WINDOW ledger AS (PARTITION BY plan_id ORDER BY txn_timestamp, txn_id)
