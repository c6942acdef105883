SELECT row_number() OVER (ORDER BY change_time, txn_id) AS position, *
FROM (SELECT coalesce(updated_at, deleted_at) AS change_time, * FROM ({{changed_transactions}}))
