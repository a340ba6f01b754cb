-- uses: flown_legs
SELECT round_trip_id, leg_dir, count(*) AS legs, count(*) FILTER (on_time_arr) AS on_time_legs,
       coalesce(sum(distance) FILTER (distance > 0), 0) AS miles
FROM flown_legs
GROUP BY ALL
