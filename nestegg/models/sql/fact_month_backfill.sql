WITH reloaded AS (
    SELECT {{fact_columns}}
    FROM ({{source_transactions}}) AS t {{raw_owner_joins}}
    WHERE t.deleted_at IS NULL AND t.txn_timestamp::DATE BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
)
SELECT * FROM reloaded
UNION ALL
SELECT * FROM ({{raw_fact}}) ANTI JOIN reloaded USING (txn_id)
WHERE (transaction_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31') IS NOT TRUE
