WITH
    counts AS (
        SELECT date_day, count(*) AS n FROM ({{live_transactions}}) JOIN ({{calendar}}) USING (date_day) GROUP BY ALL
    ),
    days AS (
        SELECT date_day, coalesce(n, 0) AS transactions
        FROM ({{calendar}}) LEFT JOIN counts USING (date_day)
        WHERE date_day BETWEEN (SELECT min(date_day) FROM counts) AND (SELECT max(date_day) FROM counts)
    )
SELECT
    days.date_day,
    transactions,
    median(coalesce(counts.n, 0))::BIGINT AS baseline,
    CASE
        WHEN baseline = 0 THEN 'unknown'
        WHEN transactions > 2 * baseline THEN 'high'
        WHEN transactions < baseline / 2 THEN 'low'
        ELSE 'normal'
    END AS flag
FROM (SELECT *, date_day - unnest([7, 14, 21, 28, 35]) AS earlier FROM days) AS days
LEFT JOIN counts ON counts.date_day = days.earlier
GROUP BY 1, 2
