WITH compared (source_name, row_id, is_missing, last_change, watermark, differences) AS (
    SELECT
        'postgres_savings_plan', s.plan_id, r.plan_id IS NULL,
        greatest(s.updated_at, s.deleted_at), ({{plan_watermark}}),
        concat_ws(
            ',',
            if(s.amount IS DISTINCT FROM r.amount, 'amount', NULL),
            if(s.created_at IS DISTINCT FROM r.created_at, 'created_at', NULL),
            if(s.customer_uid IS DISTINCT FROM r.customer_uid, 'customer_uid', NULL),
            if(s.deleted_at IS DISTINCT FROM r.deleted_at, 'deleted_at', NULL),
            if(s.end_date IS DISTINCT FROM r.end_date, 'end_date', NULL),
            if(s.frequency IS DISTINCT FROM r.frequency, 'frequency', NULL),
            if(s.product_type IS DISTINCT FROM r.product_type, 'product_type', NULL),
            if(s.start_date IS DISTINCT FROM r.start_date, 'start_date', NULL),
            if(s.status IS DISTINCT FROM r.status, 'status', NULL),
            if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL)
        )
    FROM ({{source_plans}}) AS s LEFT JOIN raw_savings_plan AS r ON r.plan_id = s.plan_id
    UNION ALL
    SELECT
        'postgres_savingstransaction', s.txn_id, r.txn_id IS NULL,
        greatest(s.updated_at, s.deleted_at), ({{transaction_watermark}}),
        concat_ws(
            ',',
            if(s.amount IS DISTINCT FROM r.amount, 'amount', NULL),
            if(s.currency IS DISTINCT FROM r.currency, 'currency', NULL),
            if(s.deleted_at IS DISTINCT FROM r.deleted_at, 'deleted_at', NULL),
            if(s.plan_id IS DISTINCT FROM r.plan_id, 'plan_id', NULL),
            if(s.rate IS DISTINCT FROM r.rate, 'rate', NULL),
            if(s.side IS DISTINCT FROM r.side, 'side', NULL),
            if(s.txn_timestamp IS DISTINCT FROM r.txn_timestamp, 'txn_timestamp', NULL),
            if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL)
        )
    FROM ({{source_transactions}}) AS s LEFT JOIN raw_savingstransaction AS r ON r.txn_id = s.txn_id
)
SELECT
    source_name,
    row_id,
    if(is_missing, 'missing', 'stale') AS problem,
    if(is_missing, NULL, differences) AS changed_columns,
    if(last_change IS NULL, 'no_timestamp', 'old_timestamp') AS cause
FROM compared
WHERE (last_change > watermark) IS NOT TRUE AND (is_missing OR differences <> '')
