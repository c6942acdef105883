WITH
    steps (step, selector) AS (
        VALUES (1, 'monitoring.data_freshness'), (2, 'marts'), (3, 'staging'), (4, 'fact_savings_transactions')
    ),
    after_sync (model, from_step, row_count) AS (
        VALUES
            ('stg_users', 1, (SELECT count(uid) FROM ({{synced_users}}))),
            ('stg_savings_plan', 1, (SELECT count(*) FROM ({{synced_plans}}) WHERE deleted_at IS NULL)),
            ('dim_users', 2, (SELECT count(uid) FROM ({{synced_users}}))),
            ('stg_savings_transactions', 3, (SELECT count(*) FROM ({{nightly_staging}}))),
            ('fact_savings_transactions', 4, (SELECT count(*) FROM ({{nightly_fact}})))
    )
SELECT
    step,
    selector,
    model,
    selector IN (model, layer, layer || '.' || model) AS built,
    if(step >= from_step, after_sync.row_count, before_sync.row_count) AS row_count
FROM steps, ({{model_sizes}}) AS before_sync LEFT JOIN after_sync USING (model)
