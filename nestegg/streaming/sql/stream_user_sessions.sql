WITH
    marked AS (
        SELECT
            customer_uid AS user_id, txn_timestamp, {{naira_value}} AS naira_value,
            lag(txn_timestamp) OVER (PARTITION BY customer_uid ORDER BY txn_timestamp)
                < txn_timestamp - INTERVAL 30 MINUTE AS after_break
        FROM ({{source_transactions}}) AS t JOIN savings_plan USING (plan_id)
        WHERE t.deleted_at IS NULL AND txn_timestamp IS NOT NULL AND customer_uid IS NOT NULL
    )
SELECT
    user_id, min(txn_timestamp) AS session_start, max(txn_timestamp) AS session_end,
    count(*) AS transactions, coalesce(sum(naira_value), 0) AS gross_value
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY txn_timestamp) AS breaks FROM marked)
GROUP BY user_id, breaks
