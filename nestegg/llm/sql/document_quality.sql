WITH
    worded AS (
        SELECT
            doc_id,
            text,
            regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
            [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
    ),
    repeated_windows AS (
        SELECT doc_id, first
        FROM (
            SELECT
                doc_id,
                unnest(range(1, len(words) - 6)) AS first,
                unnest([words[one : one + 7] FOR one IN range(1, len(words) - 6)]) AS run
            FROM worded
        )
        QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT word) AS n_repeat_words
        FROM (SELECT doc_id, unnest(range(first, first + 8)) AS word FROM repeated_windows)
        GROUP BY doc_id
    )
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 20 * n_words
        AND 2 * n_dup_lines <= len(lines)
        AND 2 * len(regexp_extract_all(text, '[^\pL\pM\x20\x09-\x0D]')) <= word_chars
        AND 2 * len(regexp_extract_all(text, '\p{Lu}')) <= word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND len(list_distinct(words)) >= 2 * sqrt(n_words) AS kept
FROM worded LEFT JOIN repeats USING (doc_id)
