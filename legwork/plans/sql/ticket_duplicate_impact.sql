-- uses: round_trip_tickets
SELECT round_trip_id, ticket_count, distinct_tickets, total_revenue, distinct_revenue
FROM (
  SELECT round_trip_id, count(*) AS ticket_count, coalesce(sum(itinerary_revenue), 0) AS total_revenue
  FROM round_trip_tickets GROUP BY ALL
) JOIN (
  SELECT round_trip_id, count(*) AS distinct_tickets,
         coalesce(sum(itinerary_revenue), 0) AS distinct_revenue
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM round_trip_tickets) GROUP BY ALL
) USING (round_trip_id)
