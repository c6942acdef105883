WITH
    staged AS ({{staged_transactions}}),
    fact AS ({{raw_fact}}),
    user_keys AS (SELECT {{user_key}} AS user_key FROM raw_users AS u),
    key_columns (model, column_name) AS (VALUES
        ('stg_users', 'user_id'), ('stg_savings_plan', 'plan_id'), ('stg_savings_transactions', 'txn_id'),
        ('dim_users', 'user_key'), ('fact_savings_transactions', 'txn_id')
    ),
    key_values (model, key_value) AS (
        SELECT 'stg_users', uid FROM raw_users
        UNION ALL SELECT 'stg_savings_plan', plan_id FROM raw_savings_plan WHERE deleted_at IS NULL
        UNION ALL SELECT 'stg_savings_transactions', txn_id FROM staged
        UNION ALL SELECT 'dim_users', user_key FROM user_keys
        UNION ALL SELECT 'fact_savings_transactions', txn_id FROM fact
    ),
    key_counts AS (
        SELECT * FROM key_columns LEFT JOIN (SELECT *, count(*) AS n FROM key_values GROUP BY ALL) USING (model)
    )
SELECT model, column_name, 'not_null' AS test, coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS failures
FROM key_counts GROUP BY model, column_name
UNION ALL
SELECT model, column_name, 'unique', count(key_value) FILTER (n > 1) FROM key_counts GROUP BY model, column_name
UNION ALL
SELECT 'stg_savings_transactions', 'amount', 'not_null', count(*) FROM staged WHERE amount IS NULL
UNION ALL
SELECT 'stg_savings_transactions', 'side', 'accepted_values', count(DISTINCT side)
FROM staged WHERE side NOT IN ('buy', 'sell')
UNION ALL
SELECT 'fact_savings_transactions', 'user_key', 'relationships', count(user_key)
FROM fact ANTI JOIN user_keys USING (user_key)
