-- uses: flights_engineered
SELECT round_trip_id, count(*) AS scheduled_legs, count(*) FILTER (cancelled = 0) AS flown_legs,
       avg(1 - cancelled) AS completion_factor
FROM flights_engineered
GROUP BY ALL
