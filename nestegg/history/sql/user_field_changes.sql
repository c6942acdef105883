WITH
    numbered AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY exported_at) AS n FROM ({{appearances}})),
    fields AS (
        SELECT
            uid, n, entry.key AS field, coalesce(json_normalize(entry.value)::VARCHAR, 'null') AS json_text,
            if(entry.type = 'VARCHAR', entry.value ->> '$', NULL) AS string_text
        FROM numbered, json_each(numbered.object) AS entry
        WHERE entry.key <> '_id'
    )
SELECT
    uid,
    exported_at,
    field,
    CASE WHEN was.json_text IS NULL THEN 'added' WHEN now.json_text IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    was.string_text AS old_text,
    now.string_text AS new_text
FROM fields AS now
FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM fields) AS was USING (uid, n, field)
JOIN numbered USING (uid, n)
WHERE n > 1 AND was.json_text IS DISTINCT FROM now.json_text
