SELECT
    doc_id,
    CASE
        WHEN object IS NULL THEN 'malformed'
        WHEN uid IS NULL THEN 'no_uid'
        WHEN doc_id < max(doc_id) OVER (PARTITION BY uid) THEN 'superseded'
        ELSE 'accepted'
    END AS outcome,
    uid, first_name, last_name, occupation, state
FROM (SELECT doc_id, {{parsed_document_columns}} FROM user_documents)
