-- uses: route_summary
SELECT round_trip_id, operating_profit, completed_round_trips, on_time_arr_rate
FROM route_summary AS r
WHERE NOT EXISTS (
  SELECT 1 FROM route_summary AS o
  WHERE o.operating_profit >= r.operating_profit
    AND o.completed_round_trips >= r.completed_round_trips
    AND o.on_time_arr_rate >= r.on_time_arr_rate
    AND (o.operating_profit > r.operating_profit OR o.completed_round_trips > r.completed_round_trips
         OR o.on_time_arr_rate > r.on_time_arr_rate)
)
