SELECT
    date_day,
    year(date_day)::INTEGER AS year,
    month(date_day)::INTEGER AS month,
    day(date_day)::INTEGER AS day,
    rpad(dayname(date_day), 9, ' ') AS day_name,
    strftime(date_day, '%b') AS month_name,
    count(txn_id) AS transactions,
    count(DISTINCT user_key) AS users
FROM ({{calendar}}) LEFT JOIN ({{raw_fact}}) ON transaction_date = date_day
GROUP BY date_day
