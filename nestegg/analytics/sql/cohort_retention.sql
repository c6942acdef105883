WITH
    activity AS (
        SELECT DISTINCT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month
        FROM ({{live_transactions}}) JOIN ({{calendar}}) USING (date_day)
        WHERE user_id IS NOT NULL
    ),
    grid AS (
        SELECT
            *, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM activity)))) AS later
        FROM (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY 1)
    )
SELECT
    grid.cohort_month, later::INTEGER AS months_since, cohort_size,
    count(user_id) AS active_users, active_users / cohort_size AS retention
FROM grid
LEFT JOIN activity
    ON activity.cohort_month = grid.cohort_month AND date_diff('month', activity.cohort_month, month) = later
GROUP BY 1, 2, 3
