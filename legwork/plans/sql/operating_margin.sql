-- uses: route_volume, route_revenue
SELECT round_trip_id, completed_round_trips, total_revenue, 0.375 * miles AS operating_cost,
       coalesce(total_revenue, 0) - operating_cost AS operating_profit,
       operating_profit / nullif(total_revenue, 0) AS operating_margin
FROM route_volume LEFT JOIN route_revenue USING (round_trip_id)
