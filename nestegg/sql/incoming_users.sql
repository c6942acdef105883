SELECT *, count(*) OVER (PARTITION BY uid) AS documents, {{fingerprint}} AS record_hash
FROM (SELECT doc_id, {{parsed_document_columns}} FROM user_documents)
WHERE uid IS NOT NULL
QUALIFY doc_id = max(doc_id) OVER (PARTITION BY uid)
