WITH both_sides AS (
    SELECT true AS in_source, * FROM ({{source_transactions}})
    UNION ALL BY NAME
    SELECT false AS in_source, * FROM raw_savingstransaction
)
SELECT
    date_trunc('month', txn_timestamp)::DATE AS month,
    upper(currency) AS currency,
    count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS raw_rows,
    coalesce(sum(amount) FILTER (in_source), 0) AS source_amount,
    coalesce(sum(amount) FILTER (NOT in_source), 0) AS raw_amount,
    source_amount - raw_amount AS amount_difference,
    source_rows = raw_rows AND source_amount = raw_amount AS matches
FROM both_sides
WHERE deleted_at IS NULL
GROUP BY 1, 2
