WITH
    loaded AS (SELECT * EXCLUDE (extracted_at) FROM raw_savingstransaction WHERE deleted_at IS NULL),
    rebuilt AS (SELECT * FROM ({{source_transactions}}) WHERE deleted_at IS NULL),
    taken AS (SELECT * FROM rebuilt WHERE txn_timestamp > (SELECT coalesce(max(txn_timestamp), {{epoch}}) FROM loaded)),
    extended AS (SELECT * FROM taken UNION ALL BY NAME SELECT * FROM loaded ANTI JOIN taken USING (txn_id))
SELECT
    coalesce(e.txn_id, r.txn_id) AS txn_id,
    CASE WHEN e.txn_id IS NULL THEN 'missing' WHEN r.txn_id IS NULL THEN 'ghost' ELSE 'changed' END AS problem,
    e.amount AS incremental_amount,
    r.amount AS rebuilt_amount
FROM extended AS e FULL JOIN rebuilt AS r ON r.txn_id = e.txn_id
WHERE
    (e.txn_id, e.plan_id, e.amount, e.rate, e.txn_timestamp, upper(e.currency), lower(e.side))
    IS DISTINCT FROM (r.txn_id, r.plan_id, r.amount, r.rate, r.txn_timestamp, upper(r.currency), lower(r.side))
