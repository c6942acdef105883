WITH funded AS (
    SELECT * FROM raw_savings_plan
    WHERE plan_id IN (SELECT plan_id FROM ({{live_transactions}}) WHERE amount > 0 AND side = 'buy')
)
SELECT
    date_trunc('month', extracted_at)::DATE AS first_seen_month,
    count(*) AS users,
    count(*) FILTER (uid IN (SELECT customer_uid FROM raw_savings_plan)) AS with_plan,
    count(*) FILTER (uid IN (SELECT customer_uid FROM funded)) AS with_funded_plan,
    count(*) FILTER (uid IN (SELECT customer_uid FROM funded WHERE lower(status) = 'completed')) AS with_completed_plan
FROM raw_users
GROUP BY 1
