WITH
    named AS (
        SELECT uid, state_code, string_split(lower(first_name || ' ' || last_name), '') AS letters
        FROM (
            SELECT uid, trim(first_name, ' '), trim(last_name, ' '), upper(trim(state, ' ')) FROM raw_users
        ) AS trimmed (uid, first_name, last_name, state_code)
        WHERE first_name <> '' AND last_name <> '' AND state_code <> ''
    ),
    -- DuckDB counts edits in bytes, of which a character has up to four, so this only narrows the search.
    near AS (
        SELECT a.uid AS uid_a, b.uid AS uid_b, a.state_code, a.letters AS one, b.letters AS other
        FROM named AS a JOIN named AS b ON a.state_code = b.state_code AND a.uid < b.uid
        WHERE abs(len(a.letters) - len(b.letters)) <= 1
            AND levenshtein(array_to_string(a.letters, ''), array_to_string(b.letters, '')) <= 4
    )
SELECT uid_a, uid_b, state_code, (one <> other)::INTEGER AS distance
FROM (
    SELECT *, list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(one, other)], true) AS fork
    FROM near
)
WHERE one = other OR one[fork + 1:] IN (other[fork + 1:], other[fork:]) OR one[fork:] = other[fork + 1:]
