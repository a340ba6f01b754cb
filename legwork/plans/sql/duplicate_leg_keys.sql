-- uses: ingest_flights
SELECT fl_date::DATE AS flight_day, op_carrier, op_carrier_fl_num, origin, leg_id,
       count(*) OVER (PARTITION BY fl_date::DATE, op_carrier, op_carrier_fl_num, origin) AS key_rows,
       'duplicate_key' AS issue
FROM ingest_flights
QUALIFY key_rows > 1
