WITH found (column_name, value) AS (
    SELECT 'side', lower(side) FROM raw_savingstransaction WHERE lower(side) NOT IN ('buy', 'sell')
    UNION ALL
    SELECT 'currency', upper(currency) FROM raw_savingstransaction
    WHERE upper(currency) NOT IN ('NGN', 'USD', 'GBP', 'EUR')
    UNION ALL
    SELECT 'status', status FROM raw_savings_plan
    WHERE deleted_at IS NULL AND status NOT IN ('active', 'paused', 'completed', 'cancelled')
    UNION ALL
    SELECT 'frequency', frequency FROM raw_savings_plan
    WHERE deleted_at IS NULL AND frequency NOT IN ('daily', 'weekly', 'monthly')
)
SELECT column_name, value, count(*) AS n_records FROM found GROUP BY ALL
