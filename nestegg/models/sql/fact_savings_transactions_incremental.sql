WITH
    first_run AS ({{raw_fact}}),
    second_run AS (
        SELECT {{fact_columns}}
        FROM ({{source_transactions}}) AS t
        LEFT JOIN savings_plan AS p USING (plan_id)
        LEFT JOIN raw_users AS u ON u.uid = p.customer_uid
        WHERE t.deleted_at IS NULL AND t.txn_timestamp > (SELECT coalesce(max(txn_timestamp), {{epoch}}) FROM first_run)
    )
SELECT * FROM second_run UNION ALL SELECT * FROM first_run ANTI JOIN second_run USING (txn_id)
