-- uses: typed_reports
SELECT 'airports' AS table_name, count(*) AS raw_rows, 0 AS unreadable_period, 0 AS other_period,
       count(*) AS kept_rows
FROM airports
UNION ALL
SELECT 'flights', count(*), count(*) - count(fl_date),
       count(*) FILTER (year(fl_date) <> 2019 OR quarter(fl_date) <> 1),
       count(*) FILTER (year(fl_date) = 2019 AND quarter(fl_date) = 1)
FROM typed_reports WHERE revision_id IS NULL
UNION ALL
SELECT 'tickets', count(*), count(*) FILTER ((y % 1 = 0 AND q % 1 = 0) IS NOT TRUE),
       count(*) FILTER (y % 1 = 0 AND q % 1 = 0 AND (y <> 2019 OR q <> 1)),
       count(*) FILTER (y = 2019 AND q = 1)
FROM (SELECT @number(year) AS y, @number(quarter) AS q FROM tickets)
