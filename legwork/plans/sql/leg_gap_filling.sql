-- uses: flown_legs
SELECT leg_id, round_trip_id, coalesce(miles, median(miles) OVER route) AS distance,
       coalesce(taken, median(taken) OVER route) AS occupancy_rate,
       miles IS NULL AS distance_was_bad, taken IS NULL AS occupancy_was_bad
FROM (
  SELECT leg_id, round_trip_id, CASE WHEN distance > 0 THEN distance END AS miles,
         CASE WHEN occupancy_rate BETWEEN 0 AND 1.2 THEN occupancy_rate END AS taken
  FROM flown_legs
)
WINDOW route AS (PARTITION BY round_trip_id)
QUALIFY distance_was_bad OR occupancy_was_bad
