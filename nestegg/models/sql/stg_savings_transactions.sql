{{staged_transactions}}
