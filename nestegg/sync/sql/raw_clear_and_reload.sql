SELECT *, {{run_time}} AS extracted_at FROM ({{source_transactions}})
