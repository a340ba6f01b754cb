-- uses: round_trip_tickets, ingest_airports
WITH states AS (
  SELECT iata_code, min(state) AS state FROM ingest_airports
  WHERE iata_code <> 'NAN' GROUP BY iata_code HAVING count(DISTINCT state) = 1
)
SELECT coalesce(a.state, 'unknown') AS origin_state, coalesce(b.state, 'unknown') AS dest_state,
       count(*) AS ticket_count, coalesce(sum(passengers), 0) AS total_passengers,
       coalesce(sum(itinerary_revenue), 0) AS total_revenue
FROM round_trip_tickets
LEFT JOIN states AS a ON a.iata_code = origin
LEFT JOIN states AS b ON b.iata_code = dest
GROUP BY 1, 2
