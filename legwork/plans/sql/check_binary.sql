-- uses: raw_cancelled_check
SELECT value, issue FROM raw_cancelled_check
