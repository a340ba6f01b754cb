-- uses: route_scores
SELECT board, (row_number() OVER best_first)::INTEGER AS position, round_trip_id, metric_value
FROM (
  SELECT 'busiest' AS board, 10 AS places, round_trip_id, completed_round_trips::DOUBLE AS metric_value
  FROM route_scores
  UNION ALL SELECT 'most_profitable', 10, round_trip_id, operating_profit FROM route_scores
  UNION ALL SELECT 'recommended', 5, round_trip_id, score FROM route_scores
)
WINDOW best_first AS (PARTITION BY board ORDER BY round(metric_value, 9) DESC, round_trip_id)
QUALIFY row_number() OVER best_first <= places
