SELECT
    source_name, row_id, plan_id, product_type, customer_uid, amount, frequency, start_date, end_date, status,
    created_at, currency, side, rate, txn_timestamp, updated_at, deleted_at, extracted_at
FROM (
    SELECT 'postgres_savings_plan' AS source_name, plan_id AS row_id, * FROM ({{synced_plans}})
    UNION ALL BY NAME
    SELECT 'postgres_savingstransaction' AS source_name, txn_id AS row_id, * FROM ({{synced_transactions}})
)
