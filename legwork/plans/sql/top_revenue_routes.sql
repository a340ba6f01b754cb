-- uses: route_revenue
SELECT * FROM route_revenue ORDER BY total_revenue DESC, round_trip_id LIMIT 10
