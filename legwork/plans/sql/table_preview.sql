-- uses: flights_engineered
SELECT received_at, leg_id, fl_date, op_carrier, round_trip_id, leg_dir, on_time_both
FROM flights_engineered
ORDER BY ALL
LIMIT 3
