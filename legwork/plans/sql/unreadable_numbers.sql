WITH cells AS (
  SELECT 'flights' AS table_name, column_name, cell
  FROM flights UNPIVOT (cell FOR column_name IN (
    cancelled, dep_delay, arr_delay, distance, crs_elapsed_time, actual_elapsed_time, air_time,
    carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay, occupancy_rate
  ))
  UNION ALL
  SELECT 'tickets', column_name, cell
  FROM tickets UNPIVOT (cell FOR column_name IN (
    "year", "quarter", roundtrip, passengers, itin_fare, distance
  ))
)
SELECT table_name, column_name,
       regexp_replace(regexp_replace(cell, '[0-9]+', '9', 'g'), '[A-Za-z][A-Za-z ]*', 'a', 'g') AS shape,
       count(*) AS row_count, min(cell) AS example
FROM cells
WHERE @text(cell) IS NOT NULL AND @number(cell) IS NULL
GROUP BY 1, 2, 3
