SELECT * EXCLUDE (change_id, captured_at), TIMESTAMPTZ '2025-07-15 00:00:00+00' AS extracted_at
FROM plan_changes
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY change_id DESC) = 1
UNION ALL BY NAME
SELECT * FROM raw_savings_plan ANTI JOIN plan_changes USING (plan_id)
