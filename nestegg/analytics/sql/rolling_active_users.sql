SELECT
    date_day,
    count(DISTINCT user_id) FILTER (active_on = date_day) AS active_1d,
    count(DISTINCT user_id) FILTER (active_on > date_day - 7) AS active_7d,
    count(DISTINCT user_id) AS active_30d,
    active_1d / active_30d AS stickiness
FROM ({{calendar}})
JOIN (SELECT DISTINCT user_id, date_day AS active_on FROM ({{live_transactions}}) WHERE user_id IS NOT NULL)
    ON active_on BETWEEN date_day - 29 AND date_day
GROUP BY date_day
