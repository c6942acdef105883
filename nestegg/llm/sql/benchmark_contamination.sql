WITH
    worded AS (
        SELECT
            doc_id,
            item_id,
            regexp_extract_all(
                translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
            ) AS words
        FROM (FROM documents UNION ALL BY NAME FROM benchmark)
    ),
    item_windows AS (
        SELECT
            item_id,
            width,
            unnest([words[first : first + width - 1] FOR first IN range(1, len(words) - width + 2)]) AS run
        FROM (SELECT *, least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0)
    ),
    document_windows AS (
        SELECT doc_id, unnest(firsts) AS first, unnest([words[one : one + width - 1] FOR one IN firsts]) AS run
        FROM (
            SELECT *, range(1, len(words) - width + 2) AS firsts
            FROM worded, (SELECT DISTINCT width FROM item_windows)
            WHERE doc_id IS NOT NULL
        )
    ),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
        FROM document_windows JOIN item_windows USING (run)
    )
SELECT
    doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
