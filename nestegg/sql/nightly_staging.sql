WITH
    old_staging AS ({{staged_transactions}}),
    restaged AS (
        SELECT {{staged_columns}}
        FROM ({{synced_transactions}}) AS t LEFT JOIN ({{synced_plans}}) AS p USING (plan_id)
        WHERE greatest(t.updated_at, t.deleted_at) > (SELECT coalesce(max(updated_at), {{epoch}}) FROM old_staging)
    )
SELECT * FROM restaged UNION ALL SELECT * FROM old_staging ANTI JOIN restaged USING (txn_id)
