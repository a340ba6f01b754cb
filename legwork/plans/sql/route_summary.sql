-- uses: route_volume, route_revenue
SELECT round_trip_id, completed_round_trips, total_revenue, on_time_arr_rate,
       0::DOUBLE AS operating_cost, coalesce(total_revenue, 0) AS operating_profit
FROM route_volume LEFT JOIN route_revenue USING (round_trip_id)
