-- uses: ingest_tickets
SELECT least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id, count(*) AS itineraries,
       coalesce(sum(passengers * itin_fare), 0) AS total_revenue
FROM (
  SELECT * FROM ingest_tickets
  QUALIFY row_number() OVER (
    PARTITION BY itin_id
    ORDER BY received_at DESC, itin_fare DESC NULLS LAST, passengers DESC NULLS LAST, roundtrip DESC,
             origin DESC, dest DESC
  ) = 1
)
WHERE roundtrip = 1
GROUP BY 1
