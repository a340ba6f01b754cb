-- uses: route_summary
SELECT chart, round_trip_id, place::INTEGER AS position, completed_round_trips, operating_profit,
       on_time_arr_rate
FROM (
  SELECT *, 'busiest_routes' AS chart,
         row_number() OVER (ORDER BY completed_round_trips DESC, round_trip_id) AS place
  FROM route_summary
  UNION ALL
  SELECT *, 'most_profitable_routes', row_number() OVER (ORDER BY operating_profit DESC, round_trip_id)
  FROM route_summary
  UNION ALL
  SELECT *, 'profit_vs_on_time', NULL FROM route_summary
)
WHERE place IS NULL OR place <= 10
