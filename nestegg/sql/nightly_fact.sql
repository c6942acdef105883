WITH
    old_fact AS ({{raw_fact}}),
    taken AS (
        SELECT {{fact_columns}}
        FROM ({{nightly_staging}}) AS t LEFT JOIN ({{synced_users}}) AS u ON u.uid = t.user_id
        WHERE NOT t.is_deleted AND t.txn_timestamp > (SELECT coalesce(max(txn_timestamp), {{epoch}}) FROM old_fact)
    )
SELECT * FROM taken UNION ALL SELECT * FROM old_fact ANTI JOIN taken USING (txn_id)
