WITH
    booked AS (
        SELECT txn_id, currency, date_day AS transaction_date, rate
        FROM ({{live_transactions}})
        WHERE rate IS NOT NULL AND currency IN ('NGN', 'USD', 'GBP', 'EUR')
    ),
    medians AS (
        SELECT currency, transaction_date, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate
        FROM booked GROUP BY 1, 2
    )
SELECT * FROM booked JOIN medians USING (currency, transaction_date)
WHERE 10 * abs(rate - median_rate) > abs(median_rate)
