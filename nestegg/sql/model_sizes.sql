SELECT * FROM (VALUES
    ('stg_users', 'staging', 'view', (SELECT count(uid) FROM raw_users)),
    ('stg_savings_plan', 'staging', 'view', (SELECT count(*) FROM raw_savings_plan WHERE deleted_at IS NULL)),
    ('stg_savings_transactions', 'staging', 'incremental', (SELECT count(*) FROM ({{staged_transactions}}))),
    ('dim_users', 'marts', 'table', (SELECT count(uid) FROM raw_users)),
    ('dim_date', 'marts', 'table', (SELECT count(*) FROM ({{calendar}}))),
    ('fact_savings_transactions', 'marts', 'incremental', (SELECT count(*) FROM ({{raw_fact}}))),
    ('data_freshness', 'monitoring', 'view', 3)
) AS sizes (model, layer, materialization, row_count)
