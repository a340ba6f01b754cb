-- uses: ingest_airports
SELECT iata_code, 'duplicate_key' AS issue
FROM ingest_airports
QUALIFY count(*) OVER (PARTITION BY iata_code) > 1
