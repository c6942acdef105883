SELECT *
FROM (SELECT doc_id, exported_at, {{parsed_document_columns}} FROM user_snapshots)
WHERE uid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid, exported_at ORDER BY doc_id DESC) = 1
