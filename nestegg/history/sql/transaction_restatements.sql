WITH versions AS (
    SELECT
        *, {{signed_value}} * (deleted_at IS NULL)::TINYINT AS worth,
        row_number() OVER (PARTITION BY txn_id ORDER BY change_id) AS n
    FROM (SELECT DISTINCT * FROM transaction_changes) AS t
)
SELECT
    b.captured_at::DATE AS captured_date,
    CASE
        WHEN a.deleted_at IS NULL AND b.deleted_at IS NOT NULL THEN 'deleted'
        WHEN a.deleted_at IS NOT NULL AND b.deleted_at IS NULL THEN 'restored'
        WHEN (a.plan_id, a.amount, a.currency, a.side, a.rate, a.txn_timestamp)
            IS DISTINCT FROM (b.plan_id, b.amount, b.currency, b.side, b.rate, b.txn_timestamp) THEN 'corrected'
        ELSE 'touched'
    END AS kind,
    count(*) AS changes,
    sum(b.worth - a.worth) AS value_change
FROM versions AS a JOIN versions AS b ON b.txn_id = a.txn_id AND b.n = a.n + 1
GROUP BY 1, 2
