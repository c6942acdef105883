{{fed_transactions}}
