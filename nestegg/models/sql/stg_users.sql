SELECT uid AS user_id, {{clean_user_columns}}, coalesce(updated_at, extracted_at) AS record_timestamp FROM raw_users
