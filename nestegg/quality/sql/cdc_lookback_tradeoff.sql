WITH
    plans AS ({{source_plans}}),
    transactions AS ({{source_transactions}}),
    wrong_plans AS (FROM plans EXCEPT SELECT * EXCLUDE (extracted_at) FROM raw_savings_plan),
    wrong_transactions AS (FROM transactions EXCEPT SELECT * EXCLUDE (extracted_at) FROM raw_savingstransaction),
    source_rows (source_name, changed_at, is_wrong) AS (
        SELECT 'postgres_savings_plan', greatest(updated_at, deleted_at), plan_id IN (SELECT plan_id FROM wrong_plans)
        FROM plans
        UNION ALL
        SELECT
            'postgres_savingstransaction', greatest(updated_at, deleted_at),
            txn_id IN (SELECT txn_id FROM wrong_transactions)
        FROM transactions
    ),
    watermarks (source_name, watermark) AS (
        SELECT 'postgres_savings_plan', ({{plan_watermark}})
        UNION ALL
        SELECT 'postgres_savingstransaction', ({{transaction_watermark}})
    ),
    lookbacks AS (SELECT *, unnest([0, 1, 3, 7, 14, 30, 90, 365]) AS lookback_days FROM watermarks)
SELECT
    source_name,
    lookback_days,
    count(*) FILTER (changed_at > watermark - to_days(lookback_days)) AS rows_read,
    count(*) FILTER (changed_at > watermark - to_days(lookback_days) AND is_wrong) AS rows_fixed,
    count(*) FILTER (is_wrong) - rows_fixed AS rows_left_wrong
FROM lookbacks LEFT JOIN source_rows USING (source_name)
GROUP BY source_name, lookback_days
