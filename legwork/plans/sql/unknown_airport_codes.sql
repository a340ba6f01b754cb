-- uses: airport_code_uses, ingest_airports
SELECT airport_code, count(*) FILTER (left_table = 'flights') AS leg_uses,
       count(*) FILTER (left_table = 'tickets') AS ticket_uses,
       regexp_full_match(airport_code, '[A-Z]{3}') AS well_formed
FROM airport_code_uses
WHERE airport_code <> 'NAN' AND airport_code NOT IN (SELECT iata_code FROM ingest_airports)
GROUP BY airport_code
