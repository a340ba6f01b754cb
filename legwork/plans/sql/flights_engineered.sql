-- uses: ingest_flights
SELECT *, least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id,
       origin || '>' || dest AS leg_dir,
       coalesce(dep_delay <= 0, false) AS on_time_dep, coalesce(arr_delay <= 0, false) AS on_time_arr,
       coalesce(dep_delay <= 0 AND arr_delay <= 0, false) AS on_time_both
FROM ingest_flights
