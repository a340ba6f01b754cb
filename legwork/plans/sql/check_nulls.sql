-- uses: data_dictionary
SELECT column_name, 'nulls' AS issue, null_count
FROM data_dictionary
WHERE table_name = 'flights' AND null_count > 0
