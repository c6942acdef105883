array_to_string(
    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(trim(first_name, ' '), '[\pL\pN]+|[^\pL\pN]+')], ''
) AS first_name,
array_to_string(
    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(trim(last_name, ' '), '[\pL\pN]+|[^\pL\pN]+')], ''
) AS last_name,
lower(trim(occupation, ' ')) AS occupation,
upper(trim(state, ' ')) AS state_code
