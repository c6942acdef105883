WITH
    first_run AS ({{staged_transactions}}),
    second_run AS (
        SELECT {{staged_columns}}
        FROM ({{source_transactions}}) AS t LEFT JOIN savings_plan AS p USING (plan_id)
        WHERE greatest(t.updated_at, t.deleted_at) > (SELECT coalesce(max(updated_at), {{epoch}}) FROM first_run)
    )
SELECT * FROM second_run UNION ALL SELECT * FROM first_run ANTI JOIN second_run USING (txn_id)
