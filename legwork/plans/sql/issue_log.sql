-- uses: check_nulls, check_duplicates, check_code_format, check_bounds
SELECT * FROM check_nulls
UNION ALL BY NAME SELECT * FROM check_duplicates
UNION ALL BY NAME SELECT * FROM check_code_format
UNION ALL BY NAME SELECT value::VARCHAR AS value, issue FROM check_bounds
