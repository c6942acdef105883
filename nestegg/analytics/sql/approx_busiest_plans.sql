SELECT
    month, plan_id, count(*) AS approx_transactions,
    (sum(count(*)) OVER (PARTITION BY month))::BIGINT AS month_transactions
FROM ({{live_transactions}})
WHERE plan_id IS NOT NULL AND month IS NOT NULL
GROUP BY month, plan_id
QUALIFY 100 * approx_transactions > month_transactions
