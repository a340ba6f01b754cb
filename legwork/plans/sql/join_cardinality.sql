-- uses: airport_code_uses, ingest_airports
SELECT left_table, left_column, max(matches) <= 1 AS is_safe, max(matches)::DOUBLE AS max_matches,
       count(*) AS left_rows, sum(greatest(matches, 1))::BIGINT AS rows_after_lookup
FROM (
  SELECT *, (SELECT count(*) FROM ingest_airports WHERE iata_code = airport_code) AS matches
  FROM airport_code_uses
)
GROUP BY ALL
