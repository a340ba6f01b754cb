-- uses: flights_engineered
-- The legs with a valid time of departure.
SELECT *, fl_date::DATE + try_strptime(crs_dep_time, '%H%M')::TIME AS departure,
       @code(tail_num) AS aircraft
FROM flights_engineered
WHERE regexp_full_match(crs_dep_time, '([01]\d|2[0-3])[0-5]\d')
