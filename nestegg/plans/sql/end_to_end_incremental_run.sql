{{nightly_fact}}
