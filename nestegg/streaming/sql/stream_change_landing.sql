SELECT DISTINCT *, captured_at::DATE AS captured_date FROM transaction_changes
