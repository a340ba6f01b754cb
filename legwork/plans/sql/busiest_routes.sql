-- uses: route_volume
SELECT round_trip_id, completed_round_trips
FROM route_volume
ORDER BY completed_round_trips DESC, round_trip_id
LIMIT 10
