-- uses: scheduled_legs
SELECT aircraft AS tail_num, departure, leg_id, origin, dest, op_carrier, dep_delay, arr_delay,
       crs_elapsed_time, row_number() OVER rotation AS leg_no,
       origin = lag(dest) OVER rotation AS connected,
       date_diff('minute', lag(departure) OVER rotation, departure)
         - lag(crs_elapsed_time) OVER rotation AS ground_minutes
FROM (
  SELECT * FROM scheduled_legs
  WHERE cancelled = 0 AND @proper(origin) AND @proper(dest) AND aircraft <> 'NAN'
  QUALIFY row_number() OVER (
    PARTITION BY aircraft, departure
    ORDER BY leg_id, origin, dest, op_carrier, dep_delay, arr_delay, crs_elapsed_time
  ) = 1
)
WINDOW rotation AS (PARTITION BY aircraft ORDER BY departure)
