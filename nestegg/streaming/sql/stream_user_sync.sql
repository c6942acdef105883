SELECT
    uid, first_name, last_name, occupation, state,
    min(exported_at) OVER life AS extracted_at,
    coalesce(max(exported_at) FILTER (differs) OVER life, min(exported_at) OVER life) AS updated_at,
    count(*) FILTER (differs) OVER life AS updates
FROM (SELECT *, content <> lag(content) OVER (PARTITION BY uid ORDER BY exported_at) AS differs FROM ({{appearances}}))
WINDOW life AS (PARTITION BY uid)
QUALIFY exported_at = max(exported_at) OVER life
