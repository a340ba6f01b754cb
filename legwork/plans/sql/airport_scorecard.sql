-- uses: flights_engineered
SELECT airport_code, coalesce(o.departures, 0) AS departures, coalesce(i.arrivals, 0) AS arrivals,
       coalesce(o.cancellations, 0) AS cancelled_departures, coalesce(o.reach, 0) AS destinations,
       on_time_dep_rate, on_time_arr_rate
FROM (
  SELECT origin AS airport_code, count(*) FILTER (cancelled = 0) AS departures,
         count(*) FILTER (cancelled = 1) AS cancellations,
         count(DISTINCT dest) FILTER (cancelled = 0 AND dest <> origin AND @proper(dest)) AS reach,
         avg(on_time_dep::INTEGER) FILTER (cancelled = 0) AS on_time_dep_rate
  FROM flights_engineered GROUP BY origin
) AS o FULL JOIN (
  SELECT dest AS airport_code, count(*) FILTER (cancelled = 0) AS arrivals,
         avg(on_time_arr::INTEGER) FILTER (cancelled = 0) AS on_time_arr_rate
  FROM flights_engineered GROUP BY dest
) AS i USING (airport_code)
WHERE @proper(airport_code)
