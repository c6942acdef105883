SELECT * REPLACE (
    txn_timestamp::TIMESTAMPTZ AS txn_timestamp,
    updated_at::TIMESTAMPTZ AS updated_at,
    deleted_at::TIMESTAMPTZ AS deleted_at
)
FROM savingstransaction
