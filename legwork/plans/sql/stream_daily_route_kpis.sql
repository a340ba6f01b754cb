-- uses: flights_engineered
SELECT fl_date::DATE AS flight_day, round_trip_id,
       count(*) FILTER (timely AND cancelled = 0) AS flown_legs,
       count(*) FILTER (timely AND cancelled = 1) AS cancelled_legs,
       count(*) FILTER (NOT timely) AS late_reports,
       avg(on_time_arr::INTEGER) FILTER (timely AND cancelled = 0) AS on_time_arr_rate
FROM (
  SELECT *, epoch_us(received_at) < epoch_us(fl_date::DATE + INTERVAL 72 HOUR) AS timely
  FROM flights_engineered
)
GROUP BY 1, 2
