WITH starts AS (
    SELECT *
    FROM (SELECT uid, exported_at, {{clean_user_columns}} FROM ({{appearances}}))
    QUALIFY [first_name, last_name, occupation, state_code] IS DISTINCT FROM
        lag([first_name, last_name, occupation, state_code]) OVER (PARTITION BY uid ORDER BY exported_at)
)
SELECT
    uid || '_' || strftime(exported_at, '%Y%m%d%H%M%S') AS user_key,
    uid AS user_id,
    (row_number() OVER life)::INTEGER AS version,
    first_name, last_name, occupation, state_code,
    exported_at AS effective_start_date,
    coalesce((lead(exported_at) OVER life)::DATE, DATE '9999-12-31') AS effective_end_date,
    lead(exported_at) OVER life IS NULL AS is_current
FROM starts
WINDOW life AS (PARTITION BY uid ORDER BY exported_at)
