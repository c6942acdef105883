SELECT
    incoming.*,
    CASE
        WHEN known.uid IS NULL THEN 'insert'
        WHEN known.record_hash = incoming.record_hash THEN 'unchanged'
        ELSE 'update'
    END AS action,
    CASE WHEN known.uid IS NULL THEN {{run_time}} ELSE known.extracted_at END AS extracted_at
FROM ({{incoming_users}}) AS incoming
LEFT JOIN raw_users AS known ON known.uid = incoming.uid
