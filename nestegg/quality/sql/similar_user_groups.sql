WITH RECURSIVE
    pairs AS ({{similar_users}}),
    links AS (
        SELECT uid_a AS uid, uid_b AS other, state_code FROM pairs UNION SELECT uid_b, uid_a, state_code FROM pairs
    ),
    reachable AS (
        SELECT * FROM links
        UNION
        SELECT reachable.uid, links.other, links.state_code FROM reachable JOIN links ON links.uid = reachable.other
    )
SELECT uid, state_code, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY uid, state_code
