-- uses: ingest_airports
SELECT iata_code AS value, 'bad_iata' AS issue
FROM ingest_airports
WHERE NOT regexp_full_match(iata_code, '[A-Z]{3}')
