SELECT *, stratum_rows / count(*) OVER (PARTITION BY month, currency) AS weight
FROM (
    SELECT txn_id, month, currency, amount, count(*) OVER (PARTITION BY month, currency) AS stratum_rows
    FROM ({{live_transactions}})
    QUALIFY row_number() OVER (PARTITION BY month, currency ORDER BY md5(txn_id), txn_id) <= 25
)
