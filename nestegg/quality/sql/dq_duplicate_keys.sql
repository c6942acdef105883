WITH found (table_name, key_value) AS (
    SELECT 'user_documents', uid FROM (SELECT {{parsed_document_columns}} FROM user_documents) WHERE uid IS NOT NULL
    UNION ALL SELECT 'plan_changes', change_id::VARCHAR FROM plan_changes
    UNION ALL SELECT 'transaction_changes', change_id::VARCHAR FROM transaction_changes
)
SELECT table_name, key_value, count(*) AS n_records FROM found GROUP BY ALL HAVING count(*) > 1
