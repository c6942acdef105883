WITH cells (table_name, row_id, column_name, is_missing, deleted_at) AS (
    SELECT
        'raw_savingstransaction', txn_id, unnest(['plan_id', 'amount', 'txn_timestamp']),
        unnest([plan_id IS NULL, amount IS NULL, txn_timestamp IS NULL]), deleted_at
    FROM raw_savingstransaction
    UNION ALL
    SELECT
        'raw_savings_plan', plan_id, unnest(['customer_uid', 'amount']),
        unnest([customer_uid IS NULL, amount IS NULL]), deleted_at
    FROM raw_savings_plan
)
SELECT table_name, row_id, column_name, deleted_at IS NOT NULL AS is_deleted FROM cells WHERE is_missing
