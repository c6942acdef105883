SELECT * FROM cdc_metadata
UNION ALL
SELECT source_name, {{epoch}}, 'never_run', 0, {{run_time}}
FROM unnest(['mongodb_users', 'postgres_savings_plan', 'postgres_savingstransaction']) AS wanted (source_name)
ANTI JOIN cdc_metadata USING (source_name)
