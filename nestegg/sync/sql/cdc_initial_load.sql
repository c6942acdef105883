WITH
    loaded (table_name, row_count, deleted_rows, amount_total) AS (
        SELECT 'raw_savings_plan', count(*), count(deleted_at), sum(amount)
        FROM ({{source_plans}}) WHERE greatest(updated_at, deleted_at) > {{epoch}}
        UNION ALL
        SELECT 'raw_savingstransaction', count(*), count(deleted_at), sum(amount)
        FROM ({{source_transactions}}) WHERE greatest(updated_at, deleted_at) > {{epoch}}
    )
SELECT *, 'success' AS last_extraction_status, {{run_time}} AS last_extracted_timestamp, row_count AS records_extracted
FROM loaded
UNION ALL
SELECT
    'raw_users', count(DISTINCT uid), 0, NULL,
    if(count(*) > 0, 'success', 'never_run'), if(count(*) > 0, {{run_time}}, {{epoch}}), count(*)
FROM (SELECT {{parsed_document_columns}} FROM user_documents)
