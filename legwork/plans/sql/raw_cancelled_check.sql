-- uses: filter_quarter
SELECT leg_id, raw_value, value, 'cancelled_not_binary' AS issue,
       CASE WHEN value >= 1 THEN 1 ELSE 0 END AS cleaned_flag,
       value IS NULL OR trunc(value) = 0 AS flown_if_uncleaned
FROM (SELECT leg_id, cancelled AS raw_value, @number(cancelled) AS value FROM filter_quarter)
WHERE value IS NULL OR value NOT IN (0, 1)
