SELECT *, sum(net_value) OVER (ORDER BY date_day) AS cumulative_net_value
FROM (
    SELECT
        date_day,
        count(txn_id) AS transactions,
        count(DISTINCT plan_id) AS plans,
        coalesce(sum(naira_value) FILTER (side = 'buy'), 0) AS buy_value,
        coalesce(sum(naira_value) FILTER (side = 'sell'), 0) AS sell_value,
        buy_value - sell_value AS net_value
    FROM ({{calendar}}) LEFT JOIN ({{live_transactions}}) USING (date_day)
    GROUP BY date_day
)
