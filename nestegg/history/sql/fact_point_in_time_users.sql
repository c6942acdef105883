SELECT
    txn_id, user_id, txn_timestamp, exported_at AS known_at,
    lower(trim(occupation, ' ')) AS occupation, upper(trim(state, ' ')) AS state_code
FROM ({{live_transactions}}) LEFT JOIN ({{appearances}}) ON uid = user_id AND exported_at <= txn_timestamp
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY exported_at DESC) = 1
