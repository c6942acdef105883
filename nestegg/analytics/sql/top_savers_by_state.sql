SELECT
    state_code, (row_number() OVER (PARTITION BY state_code ORDER BY net_value DESC, user_id))::INTEGER AS position,
    user_id, transactions, net_value
FROM (
    SELECT upper(trim(state, ' ')) AS state_code, user_id, count(*) AS transactions, sum(signed_value) AS net_value
    FROM ({{live_transactions}}) JOIN raw_users ON uid = user_id
    GROUP BY 1, 2
)
QUALIFY position <= 10
