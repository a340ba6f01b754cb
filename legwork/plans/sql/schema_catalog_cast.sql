WITH cells AS (
  SELECT 'airports' AS table_name, column_name, cell
  FROM airports UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'flights', column_name, cell
  FROM flights UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (leg_id, received_at))))
  UNION ALL
  SELECT 'tickets', column_name, cell
  FROM tickets UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (itin_id, received_at))))
), targets AS (
  SELECT lower(@code(c.table_name)) AS table_name, lower(@code(c.column_name)) AS column_name,
         CASE trim(last(dtype ORDER BY entry_no))
              WHEN 'int64' THEN 'bigint' WHEN 'Int64' THEN 'bigint' WHEN 'float64' THEN 'double'
              WHEN 'object' THEN 'string' WHEN 'string' THEN 'string' WHEN 'bool' THEN 'boolean'
              WHEN 'datetime64[ns]' THEN 'timestamp_ntz' ELSE 'rejected' END AS target_type
  FROM schema_catalog AS c
  GROUP BY 1, 2
)
SELECT table_name, column_name, target_type, count(*) - count(@text(cell)) AS missing_count,
       count(@text(cell)) FILTER (
         CASE target_type
              WHEN 'double' THEN @number(cell) IS NOT NULL
              WHEN 'bigint' THEN @number(cell) % 1 = 0 AND abs(@number(cell)) < pow(2, 63)
              WHEN 'boolean' THEN @number(cell) IN (0, 1) OR lower(cell) IN ('true', 'false')
              WHEN 'timestamp_ntz' THEN @date(cell) IS NOT NULL
              ELSE true END IS NOT TRUE
       ) AS unfit_count
FROM cells JOIN targets USING (table_name, column_name)
GROUP BY ALL
