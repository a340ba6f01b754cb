-- uses: flights_engineered
SELECT CASE WHEN op_carrier IS NULL AND month_start IS NULL THEN 'total'
            WHEN op_carrier IS NULL THEN 'month'
            WHEN month_start IS NULL THEN 'carrier' ELSE 'carrier_month' END AS grain,
       op_carrier, month_start, count(*) AS scheduled_legs, avg(1 - cancelled) AS completion_factor,
       avg(on_time_arr::INTEGER) FILTER (cancelled = 0) AS on_time_arr_rate,
       avg(occupancy_rate) FILTER (cancelled = 0) AS load_factor
FROM (SELECT *, date_trunc('month', fl_date)::DATE AS month_start FROM flights_engineered)
GROUP BY CUBE (op_carrier, month_start)
HAVING count(*) > 0
