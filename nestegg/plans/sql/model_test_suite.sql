SELECT *, failures = 0 AS passed FROM ({{test_failures}})
