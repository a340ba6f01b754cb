-- uses: flown_legs
SELECT DISTINCT round_trip_id, flight_day,
       count(*) OVER (PARTITION BY round_trip_id, flight_day) AS flown_legs,
       count(*) OVER last_week AS legs_7d,
       sum(on_time_arr::INTEGER) OVER last_week / count(*) OVER last_week AS on_time_arr_rate_7d
FROM (SELECT *, fl_date::DATE AS flight_day FROM flown_legs)
WINDOW last_week AS (PARTITION BY round_trip_id ORDER BY flight_day RANGE INTERVAL 6 DAY PRECEDING)
