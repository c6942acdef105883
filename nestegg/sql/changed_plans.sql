SELECT * FROM ({{source_plans}}) WHERE greatest(updated_at, deleted_at) > ({{plan_watermark}})
