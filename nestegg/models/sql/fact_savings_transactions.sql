{{raw_fact}}
