{{refreshed_fact}}
