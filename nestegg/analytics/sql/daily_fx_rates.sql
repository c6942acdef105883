SELECT
    currency,
    date_day AS transaction_date,
    first(rate ORDER BY txn_timestamp, txn_id) AS open_rate,
    max(rate) AS high_rate,
    min(rate) AS low_rate,
    last(rate ORDER BY txn_timestamp, txn_id) AS close_rate,
    count(*) AS transactions,
    sum(amount) AS amount_total,
    sum(naira_value)::DOUBLE / sum(amount)::DOUBLE AS weighted_rate
FROM ({{live_transactions}})
WHERE date_day IS NOT NULL AND amount > 0 AND rate > 0 AND currency IN ('USD', 'GBP', 'EUR')
GROUP BY 1, 2
