SELECT * FROM ({{source_transactions}}) WHERE greatest(updated_at, deleted_at) > ({{transaction_watermark}})
