WITH
    spells AS (
        SELECT *
        FROM (SELECT DISTINCT plan_id, change_id, captured_at, lower(trim(status, ' ')) AS status FROM plan_changes)
        WHERE status <> ''
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY plan_id ORDER BY change_id)
    ),
    moves AS (
        SELECT
            plan_id, status AS from_status, lead(status) OVER life AS to_status,
            epoch_us(lead(captured_at) OVER life) - epoch_us(captured_at) AS stay
        FROM spells
        WINDOW life AS (PARTITION BY plan_id ORDER BY change_id)
    )
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT plan_id) AS plans,
    avg(stay) / 86400000000 AS mean_days, count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
