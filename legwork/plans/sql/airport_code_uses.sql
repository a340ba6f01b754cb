-- uses: ingest_flights, ingest_tickets
-- One row for each end of each cleaned leg and ticket.
SELECT 'flights' AS left_table, 'origin' AS left_column, origin AS airport_code FROM ingest_flights
UNION ALL SELECT 'flights', 'dest', dest FROM ingest_flights
UNION ALL SELECT 'tickets', 'origin', origin FROM ingest_tickets
UNION ALL SELECT 'tickets', 'dest', dest FROM ingest_tickets
