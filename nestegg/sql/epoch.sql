TIMESTAMPTZ '1970-01-01 00:00:00+00'
