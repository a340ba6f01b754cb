-- uses: issue_log, busiest_routes, route_breakeven
SELECT 'airports' AS table_name, count(*) AS row_count FROM ingest_airports
UNION ALL SELECT 'flights', count(*) FROM ingest_flights
UNION ALL SELECT 'tickets', count(*) FROM ingest_tickets
UNION ALL SELECT 'issue_log', count(*) FROM issue_log
UNION ALL SELECT 'flights_engineered', count(*) FROM flights_engineered
UNION ALL SELECT 'busiest_routes', count(*) FROM busiest_routes
UNION ALL SELECT 'route_revenue', count(*) FROM route_revenue
UNION ALL SELECT 'route_summary', count(*) FROM route_summary
UNION ALL SELECT 'recommended_routes', count(*) FROM recommended_routes
UNION ALL SELECT 'breakeven_top5', count(*) FROM route_breakeven
