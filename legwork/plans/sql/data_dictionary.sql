-- uses: ingest_airports, ingest_flights, ingest_tickets
SELECT table_name, column_name,
       CASE profile.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(profile.kind) END AS data_type,
       profile.total AS row_count, profile.total - profile.filled AS null_count
FROM (
  SELECT 'airports' AS table_name, * FROM (
    SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
    FROM ingest_airports
  ) UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'flights', * FROM (
    SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
    FROM ingest_flights
  ) UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'tickets', * FROM (
    SELECT {kind: typeof(min(COLUMNS(*))), total: count(*), filled: count(COLUMNS(*))} AS '\0'
    FROM ingest_tickets
  ) UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
)
