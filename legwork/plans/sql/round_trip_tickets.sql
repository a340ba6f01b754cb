-- uses: ingest_tickets
SELECT *, least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id,
       passengers * itin_fare AS itinerary_revenue
FROM ingest_tickets
WHERE roundtrip = 1
