SELECT {{staged_columns}} FROM raw_savingstransaction AS t LEFT JOIN raw_savings_plan AS p USING (plan_id)
