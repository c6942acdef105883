WITH
    objects AS (
        SELECT exported_at, object, count(*) OVER (PARTITION BY exported_at) AS export_size
        FROM (SELECT exported_at, {{parsed_document_columns}} FROM (SELECT DISTINCT * FROM user_snapshots))
        WHERE object IS NOT NULL
    ),
    fields AS (
        SELECT
            exported_at, export_size, entry.key AS field,
            CASE
                WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(entry.type)
                ELSE 'number'
            END AS json_type
        FROM objects, json_each(objects.object) AS entry
    )
SELECT
    exported_at, field, json_type, count(*) AS documents, count(*) / export_size AS share,
    row_number() OVER (PARTITION BY field, json_type ORDER BY exported_at) = 1 AS is_new
FROM fields
GROUP BY exported_at, export_size, field, json_type
