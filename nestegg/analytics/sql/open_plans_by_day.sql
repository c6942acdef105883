SELECT
    date_day, product_type AS plan_type, count(*) AS open_plans,
    count(*) FILTER (start_date = date_day) AS starting_plans, coalesce(sum(amount), 0) AS target_total
FROM ({{calendar}}) JOIN raw_savings_plan ON date_day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
WHERE deleted_at IS NULL
GROUP BY 1, 2
