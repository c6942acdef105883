SELECT {{fact_columns}} FROM ({{synced_transactions}}) AS t {{raw_owner_joins}} WHERE t.deleted_at IS NULL
