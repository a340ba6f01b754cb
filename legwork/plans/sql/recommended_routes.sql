-- uses: route_scores
SELECT * FROM route_scores ORDER BY round(score, 9) DESC, round_trip_id LIMIT 5
