SELECT coalesce(max(last_extracted_timestamp), {{epoch}})
FROM cdc_metadata
WHERE source_name = 'postgres_savings_plan'
