SELECT
    {{user_key}} AS user_key,
    uid AS user_id,
    {{clean_user_columns}},
    coalesce(updated_at, extracted_at) AS effective_start_date,
    DATE '9999-12-31' AS effective_end_date,
    true AS is_current
FROM raw_users AS u
