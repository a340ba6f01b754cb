-- Flight reports and revisions of all periods, cleaned, with the text of their dates.
SELECT leg_id, @date(r.fl_date) AS fl_date, @code(r.op_carrier) AS op_carrier,
       @text(op_carrier_fl_num) AS op_carrier_fl_num, @text(tail_num) AS tail_num,
       @code(r.origin) AS origin, @code(destination) AS dest, @text(crs_dep_time) AS crs_dep_time,
       @number(dep_delay) AS dep_delay, @number(arr_delay) AS arr_delay,
       CASE WHEN @number(r.cancelled) >= 1 THEN 1 ELSE 0 END AS cancelled,
       @number(distance) AS distance, @number(crs_elapsed_time) AS crs_elapsed_time,
       @number(actual_elapsed_time) AS actual_elapsed_time, @number(air_time) AS air_time,
       @number(carrier_delay) AS carrier_delay, @number(weather_delay) AS weather_delay,
       @number(nas_delay) AS nas_delay, @number(security_delay) AS security_delay,
       @number(late_aircraft_delay) AS late_aircraft_delay,
       @number(r.occupancy_rate) AS occupancy_rate,
       received_at, revision_id, revised_at, change_kind, r.fl_date AS raw_date
FROM (SELECT * FROM flights UNION ALL BY NAME SELECT * FROM flight_revisions) AS r
