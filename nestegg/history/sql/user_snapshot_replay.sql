WITH
    compared AS (
        SELECT *, lag(content) OVER (PARTITION BY uid ORDER BY exported_at) AS earlier FROM ({{appearances}})
    ),
    exports AS (
        SELECT
            exported_at,
            count(DISTINCT doc_id) AS fetched,
            (SELECT count(DISTINCT uid) FROM compared WHERE compared.exported_at <= s.exported_at) AS stored_users
        FROM user_snapshots AS s
        GROUP BY exported_at
    )
SELECT
    exported_at,
    fetched,
    count(uid) FILTER (earlier IS NULL) AS inserted,
    count(uid) FILTER (earlier <> content) AS updated,
    count(uid) FILTER (earlier = content) AS unchanged,
    fetched - count(uid) AS skipped,
    stored_users - count(uid) AS missing,
    stored_users
FROM exports LEFT JOIN compared USING (exported_at)
GROUP BY exported_at, fetched, stored_users
