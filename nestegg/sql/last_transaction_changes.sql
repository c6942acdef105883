SELECT * FROM transaction_changes QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC) = 1
