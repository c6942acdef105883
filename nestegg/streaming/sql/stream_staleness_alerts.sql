SELECT
    feed,
    captured_at AS silent_from,
    lead(captured_at) OVER (PARTITION BY feed ORDER BY captured_at) AS silent_until,
    epoch_us(silent_until) - epoch_us(silent_from) AS silence_micros
FROM (
    SELECT 'plan_changes' AS feed, captured_at FROM plan_changes
    UNION
    SELECT 'transaction_changes', captured_at FROM transaction_changes
)
QUALIFY silence_micros > 3600000000
