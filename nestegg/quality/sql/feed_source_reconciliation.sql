WITH
    sourced (feed, row_id, source_row, should_be_fed) AS (
        SELECT 'plan_changes', plan_id, to_json(p), greatest(updated_at, deleted_at) > {{epoch}}
        FROM ({{source_plans}}) AS p
        UNION ALL
        SELECT 'transaction_changes', txn_id, to_json(t), greatest(updated_at, deleted_at) > TIMESTAMPTZ '2025-04-01'
        FROM ({{source_transactions}}) AS t
    ),
    changes (feed, row_id, change_id, captured_at, changed_row) AS (
        SELECT 'plan_changes', plan_id, change_id, captured_at, to_json(p) FROM plan_changes AS p
        UNION ALL
        SELECT 'transaction_changes', txn_id, change_id, captured_at, to_json(t) FROM transaction_changes AS t
    ),
    replayed AS (
        SELECT feed, row_id, max_by(changed_row, change_id) AS fed_row
        FROM changes
        WHERE captured_at <= {{run_time}}
        GROUP BY ALL
    ),
    compared AS (
        SELECT
            feed,
            row_id,
            CASE
                WHEN fed_row IS NULL THEN 'not_fed' WHEN source_row IS NULL THEN 'not_in_source' ELSE 'differs'
            END AS problem,
            list_sort([
                name FOR name IN json_keys(source_row)
                IF json_extract_string(source_row, name) IS DISTINCT FROM json_extract_string(fed_row, name)
            ]) AS names
        FROM sourced FULL JOIN replayed USING (feed, row_id)
        WHERE should_be_fed OR fed_row IS NOT NULL
    )
SELECT feed, row_id, problem, CASE WHEN problem = 'differs' THEN array_to_string(names, ',') END AS changed_columns
FROM compared
WHERE problem <> 'differs' OR names <> []
