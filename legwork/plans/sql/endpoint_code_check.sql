SELECT table_name, column_name, coalesce(@text(cell), '') AS raw_value, count(*) AS row_count,
       bool_and(@proper(cleaned)) AS repairable
FROM (
  SELECT *, @code(cell) AS cleaned FROM (
    SELECT 'flights' AS table_name, 'origin' AS column_name, origin AS cell FROM flights
    UNION ALL SELECT 'flights', 'destination', destination FROM flights
    UNION ALL SELECT 'tickets', 'origin', origin FROM tickets
    UNION ALL SELECT 'tickets', 'destination', destination FROM tickets
  )
)
WHERE regexp_full_match(upper(@text(cell)), '[A-Z]{3}') IS NOT TRUE
GROUP BY 1, 2, 3
