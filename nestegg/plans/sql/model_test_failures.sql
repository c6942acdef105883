WITH
    staged AS ({{staged_transactions}}),
    fact AS ({{raw_fact}}),
    user_keys AS (SELECT {{user_key}} AS user_key FROM raw_users AS u),
    key_values (model, column_name, value) AS (
        SELECT 'stg_users', 'user_id', uid FROM raw_users WHERE uid IS NOT NULL
        UNION ALL SELECT 'stg_savings_plan', 'plan_id', plan_id FROM raw_savings_plan WHERE deleted_at IS NULL
        UNION ALL SELECT 'stg_savings_transactions', 'txn_id', txn_id FROM staged
        UNION ALL SELECT 'dim_users', 'user_key', user_key FROM user_keys
        UNION ALL SELECT 'fact_savings_transactions', 'txn_id', txn_id FROM fact
    ),
    failing_rows AS (
        SELECT model, column_name, if(value IS NULL, 'not_null', 'unique') AS test, value
        FROM key_values
        QUALIFY value IS NULL OR count(*) OVER (PARTITION BY model, value) > 1
        UNION ALL
        SELECT 'stg_savings_transactions', 'amount', 'not_null', NULL FROM staged WHERE amount IS NULL
        UNION ALL
        SELECT 'stg_savings_transactions', 'side', 'accepted_values', side FROM staged WHERE side NOT IN ('buy', 'sell')
        UNION ALL
        SELECT 'fact_savings_transactions', 'user_key', 'relationships', user_key
        FROM fact ANTI JOIN user_keys USING (user_key)
        WHERE user_key IS NOT NULL
    )
SELECT *, count(*) AS n_records FROM failing_rows GROUP BY ALL
