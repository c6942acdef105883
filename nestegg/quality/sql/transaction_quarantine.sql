SELECT txn_id, if(failed = '', 'clean', 'quarantine') AS destination, nullif(failed, '') AS reasons
FROM (
    SELECT
        t.txn_id,
        concat_ws(
            ',',
            if(t.amount IS NULL, 'null_amount', NULL),
            if(lower(t.side) NOT IN ('buy', 'sell'), 'bad_side', NULL),
            if(p.plan_id IS NULL, 'unknown_plan', NULL),
            if(p.plan_id IS NOT NULL AND u.uid IS NULL, 'unknown_user', NULL)
        ) AS failed
    FROM raw_savingstransaction AS t {{raw_owner_joins}}
)
