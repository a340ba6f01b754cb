-- uses: route_summary
SELECT *, 0.5 * operating_profit_z + 0.3 * completed_round_trips_z + 0.2 * on_time_arr_rate_z AS score
FROM (
  SELECT *, @z(operating_profit) AS operating_profit_z,
         @z(completed_round_trips) AS completed_round_trips_z,
         @z(on_time_arr_rate) AS on_time_arr_rate_z
  FROM route_summary
  WINDOW peers AS ()
)
