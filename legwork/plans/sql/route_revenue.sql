-- uses: round_trip_tickets
SELECT round_trip_id, coalesce(sum(itinerary_revenue), 0) AS total_revenue
FROM round_trip_tickets
GROUP BY ALL
