WITH written AS (SELECT * FROM ({{classified_users}}) WHERE action <> 'unchanged')
SELECT uid, first_name, last_name, occupation, state, record_hash, extracted_at, {{run_time}} AS updated_at FROM written
UNION ALL BY NAME
SELECT * FROM raw_users ANTI JOIN written USING (uid)
