WITH
    declared AS (
        SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
        FROM information_schema.columns
        WHERE table_name IN ('raw_users', 'raw_savings_plan', 'raw_savingstransaction')
    ),
    cells AS (
        SELECT 'raw_users' AS table_name, *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_users) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'raw_savings_plan', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_savings_plan)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'raw_savingstransaction', *
        FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_savingstransaction)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    )
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    if(is_text, count(*) FILTER (trim(cell, ' ') = ''), NULL) AS blank_count,
    if(is_text, max(length(cell)), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
