SELECT
    date_trunc('hour', captured_at) AS hour_start,
    count(*) AS changes,
    count(deleted_at) AS deletes,
    count(*) FILTER (txn_timestamp < captured_at - INTERVAL 24 HOUR) AS late,
    count(*) FILTER (amount IS NULL OR lower(side) NOT IN ('buy', 'sell')) AS invalid
FROM (SELECT DISTINCT * FROM transaction_changes)
GROUP BY 1
