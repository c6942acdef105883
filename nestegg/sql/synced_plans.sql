SELECT *, {{run_time}} AS extracted_at FROM ({{changed_plans}})
UNION ALL BY NAME
SELECT * FROM raw_savings_plan ANTI JOIN ({{changed_plans}}) USING (plan_id)
