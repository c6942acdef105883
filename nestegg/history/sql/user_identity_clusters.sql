WITH RECURSIVE
    links AS (
        SELECT DISTINCT doc_id, uid
        FROM (
            SELECT doc_id, {{parsed_document_columns}}
            FROM (SELECT doc_id, document FROM user_snapshots UNION SELECT doc_id, document FROM user_documents)
        )
        WHERE uid IS NOT NULL
    ),
    neighbours AS (SELECT DISTINCT a.uid, b.uid AS other FROM links AS a JOIN links AS b USING (doc_id)),
    reachable AS (
        SELECT uid, other FROM neighbours
        UNION
        SELECT reachable.uid, neighbours.other FROM reachable JOIN neighbours ON neighbours.uid = reachable.other
    )
SELECT
    reachable.uid,
    min(other) AS identity_id,
    count(DISTINCT other) AS identity_uids,
    count(DISTINCT doc_id) AS identity_documents
FROM reachable JOIN links ON links.uid = reachable.other
GROUP BY reachable.uid
