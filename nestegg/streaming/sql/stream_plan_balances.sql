SELECT plan_id, count(*) AS transactions, sum({{signed_value}}) AS balance
FROM ({{fed_transactions}}) AS t
WHERE deleted_at IS NULL AND plan_id IS NOT NULL
GROUP BY plan_id
