-- uses: ingest_flights
SELECT occupancy_rate AS value, 'occupancy_out_of_bounds' AS issue
FROM ingest_flights
WHERE occupancy_rate NOT BETWEEN 0 AND 1.2
