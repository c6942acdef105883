WITH
    failed AS (SELECT model, count(*) AS failed_tests FROM ({{test_failures}}) WHERE failures > 0 GROUP BY model),
    ancestry (reader, model) AS (VALUES
        ('dim_users', 'stg_users'),
        ('fact_savings_transactions', 'stg_users'),
        ('fact_savings_transactions', 'dim_users'),
        ('fact_savings_transactions', 'stg_savings_transactions')
    ),
    judged AS (
        SELECT *, model IN (SELECT reader FROM ancestry JOIN failed USING (model)) AS skipped
        FROM ({{model_sizes}}) LEFT JOIN failed USING (model)
    )
SELECT
    model,
    CASE WHEN skipped THEN 'skipped' WHEN failed_tests > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(skipped, NULL, row_count) AS row_count,
    if(skipped, NULL, coalesce(failed_tests, 0)) AS failed_tests
FROM judged
