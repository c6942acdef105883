WITH
    facts AS (SELECT 'initial' AS stage, * FROM ({{raw_fact}}) UNION ALL SELECT 'nightly', * FROM ({{nightly_fact}})),
    people AS (
        SELECT stage, {{user_key}} AS user_key, upper(trim(state, ' ')) AS state_code
        FROM (
            SELECT 'initial' AS stage, * FROM raw_users
            UNION ALL BY NAME
            SELECT 'nightly' AS stage, * FROM ({{synced_users}})
        ) AS u
    ),
    loads AS (
        SELECT 'initial' AS stage, max(extracted_at) AS last_update FROM raw_savingstransaction
        UNION ALL
        SELECT 'nightly', max(extracted_at) FROM ({{synced_transactions}})
    )
SELECT
    stage,
    year(date_day)::INT AS year,
    month(date_day)::INT AS month,
    state_code,
    count(*) AS transactions,
    count(DISTINCT people.user_key) AS users,
    coalesce(sum({{naira_value}}), 0) AS gross_value,
    last_update
FROM facts AS t
LEFT JOIN ({{calendar}}) ON date_day = transaction_date
LEFT JOIN people USING (stage, user_key)
JOIN loads USING (stage)
GROUP BY ALL
