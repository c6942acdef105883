SELECT {{fact_columns}} FROM raw_savingstransaction AS t {{raw_owner_joins}} WHERE t.deleted_at IS NULL
