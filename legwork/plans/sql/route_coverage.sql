-- uses: completion_factor, round_trip_tickets
SELECT round_trip_id, coalesce(f.scheduled_legs, 0) AS scheduled_legs,
       coalesce(f.flown_legs, 0) AS flown_legs, coalesce(s.ticket_count, 0) AS ticket_count,
       total_revenue,
       CASE WHEN f.flown_legs > 0 AND s.ticket_count > 0 THEN 'flown_and_sold'
            WHEN f.flown_legs > 0 THEN 'flown_only'
            WHEN s.ticket_count > 0 THEN 'sold_only' ELSE 'neither' END AS status
FROM completion_factor AS f FULL JOIN (
  SELECT round_trip_id, count(*) AS ticket_count, coalesce(sum(itinerary_revenue), 0) AS total_revenue
  FROM round_trip_tickets GROUP BY ALL
) AS s USING (round_trip_id)
