-- uses: route_summary, ingest_airports
WITH entries AS (
  SELECT * FROM ingest_airports
  QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY airport, city, state, country) = 1
), routes AS (
  SELECT *, left(round_trip_id, 3) AS code_a, substr(round_trip_id, 5) AS code_b FROM route_summary
)
SELECT round_trip_id, completed_round_trips, operating_profit, a.airport AS airport_a,
       a.city AS city_a, b.airport AS airport_b, b.city AS city_b, a.country = b.country AS domestic
FROM routes
LEFT JOIN entries AS a ON a.iata_code = code_a
LEFT JOIN entries AS b ON b.iata_code = code_b
WHERE @proper(code_a) AND @proper(code_b)
