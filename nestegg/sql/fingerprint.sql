md5(array_to_string([
    CASE
        WHEN token[1] <> '"' THEN replace(replace(token, ',', ', '), ':', ': ')
        ELSE array_to_string([
            CASE
                WHEN starts_with(piece, '\u') THEN lower(piece)
                WHEN unicode(piece) < 127 THEN piece
                WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
                ELSE printf('\u%04x\u%04x', 55232 + unicode(piece) // 1024, 56320 + unicode(piece) % 1024)
            END
            FOR piece IN regexp_extract_all(token, '\\u....|\\.|[ -\[\]-~]+|.')
        ], '')
    END
    FOR token IN regexp_extract_all(content, '"(?:[^"\\]|\\.)*"|[^"]+')
], ''))
