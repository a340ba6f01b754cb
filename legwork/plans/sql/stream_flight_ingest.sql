-- uses: flights_engineered
SELECT leg_id, received_at, fl_date, op_carrier, round_trip_id, leg_dir, cancelled, on_time_dep,
       on_time_arr, on_time_both
FROM flights_engineered
