-- uses: route_summary
SELECT * FROM route_summary ORDER BY operating_profit DESC, round_trip_id LIMIT 10
