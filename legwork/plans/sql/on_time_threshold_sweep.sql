-- uses: flown_legs
SELECT round_trip_id, threshold_min, count(*) AS flown_legs,
       count(*) FILTER (dep_delay <= threshold_min) / count(*) AS on_time_dep_rate,
       count(*) FILTER (arr_delay <= threshold_min) / count(*) AS on_time_arr_rate,
       count(*) FILTER (dep_delay <= threshold_min AND arr_delay <= threshold_min) / count(*)
         AS on_time_both_rate
FROM (SELECT *, unnest([0, 15, 30, 60]) AS threshold_min FROM flown_legs)
GROUP BY round_trip_id, threshold_min
