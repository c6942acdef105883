SELECT {{fact_columns}} FROM ({{last_transaction_changes}}) AS t {{raw_owner_joins}} WHERE t.deleted_at IS NULL
