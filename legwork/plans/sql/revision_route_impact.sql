-- uses: flight_revision_merge
WITH sides AS (
  SELECT side, least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id,
         sum(legs)::BIGINT AS legs, min(legs) AS trips, sum(on_time)::BIGINT AS on_time
  FROM (
    SELECT 'before' AS side, origin, dest, count(*) AS legs, count(*) FILTER (arr_delay <= 0) AS on_time
    FROM ingest_flights WHERE cancelled = 0 GROUP BY origin, dest
    UNION ALL
    SELECT 'after', origin, dest, count(*), count(*) FILTER (arr_delay <= 0)
    FROM flight_revision_merge WHERE cancelled = 0 GROUP BY origin, dest
  )
  GROUP BY 1, 2
)
SELECT round_trip_id,
       CASE WHEN b.legs IS NULL THEN 'added' WHEN a.legs IS NULL THEN 'removed' ELSE 'changed' END
         AS change_kind,
       coalesce(b.legs, 0) AS legs_before, coalesce(a.legs, 0) AS legs_after,
       coalesce(b.trips, 0) AS trips_before, coalesce(a.trips, 0) AS trips_after,
       coalesce(b.on_time, 0) AS on_time_before, coalesce(a.on_time, 0) AS on_time_after
FROM (SELECT * FROM sides WHERE side = 'before') AS b
FULL JOIN (SELECT * FROM sides WHERE side = 'after') AS a USING (round_trip_id)
WHERE (b.legs = a.legs AND b.trips = a.trips AND b.on_time = a.on_time) IS NOT TRUE
