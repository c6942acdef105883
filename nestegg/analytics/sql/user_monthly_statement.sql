WITH
    entries AS (
        SELECT user_id, currency, month AS booked_in, side, amount, if(side = 'buy', amount, -amount) AS movement
        FROM ({{live_transactions}})
        WHERE user_id IS NOT NULL AND amount IS NOT NULL
            AND side IN ('buy', 'sell') AND currency IN ('NGN', 'USD', 'GBP', 'EUR')
    ),
    period AS (SELECT unnest(generate_series(DATE '2023-07-01', DATE '2025-05-01', INTERVAL 1 MONTH))::DATE AS month)
SELECT
    user_id, currency, month,
    coalesce(sum(movement) FILTER (booked_in < month), 0) AS opening_balance,
    coalesce(sum(amount) FILTER (booked_in = month AND side = 'buy'), 0) AS bought,
    coalesce(sum(amount) FILTER (booked_in = month AND side = 'sell'), 0) AS sold,
    sum(movement) AS closing_balance
FROM period JOIN entries ON booked_in <= month
GROUP BY 1, 2, 3
