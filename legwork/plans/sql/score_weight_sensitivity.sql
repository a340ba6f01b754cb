-- uses: route_scores
SELECT round_trip_id, count(*) AS times_picked, count(*) FILTER (place = 1) AS times_first,
       min(place)::INTEGER AS best_position
FROM (
  SELECT round_trip_id, row_number() OVER (
    PARTITION BY a, b
    ORDER BY round((a * operating_profit_z + b * completed_round_trips_z
                    + (10 - a - b) * on_time_arr_rate_z) / 10, 9) DESC, round_trip_id
  ) AS place
  FROM (SELECT *, unnest(range(11 - a)) AS b FROM (SELECT *, unnest(range(11)) AS a FROM route_scores))
)
WHERE place <= 5
GROUP BY ALL
