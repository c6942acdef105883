WITH
    schedules AS (
        SELECT
            *,
            CASE lower(frequency) WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 WHEN 'monthly' THEN 30 END AS period_days
        FROM raw_savings_plan
        WHERE deleted_at IS NULL
    ),
    periods AS (
        SELECT
            plan_id, period_days,
            unnest(
                generate_series(start_date, least(end_date, DATE '2025-05-31'), to_days(period_days))
            )::DATE AS begins
        FROM schedules
    ),
    deposits AS (SELECT DISTINCT plan_id, date_day FROM ({{live_transactions}}) WHERE amount > 0 AND side = 'buy'),
    judged AS (
        SELECT periods.plan_id, begins, count(date_day) > 0 AS is_paid
        FROM periods
        LEFT JOIN deposits
            ON deposits.plan_id = periods.plan_id AND date_day BETWEEN begins AND begins + period_days - 1
        GROUP BY 1, 2
    ),
    runs AS (
        SELECT plan_id, count(*) AS due, count(*) FILTER (is_paid) AS paid
        FROM (SELECT *, count(*) FILTER (NOT is_paid) OVER (PARTITION BY plan_id ORDER BY begins) AS misses FROM judged)
        GROUP BY plan_id, misses
    )
SELECT
    plan_id, sum(due)::BIGINT AS periods_due, sum(paid)::BIGINT AS periods_paid, max(paid) AS longest_streak,
    periods_paid / periods_due AS adherence
FROM runs
GROUP BY plan_id
