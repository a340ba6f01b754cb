-- uses: aircraft_rotations, costed_breakeven
WITH legs AS (
  SELECT least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id, departure,
         crs_elapsed_time
  FROM aircraft_rotations WHERE origin <> dest AND crs_elapsed_time > 0
), moments AS (
  SELECT round_trip_id, moment, count(*) AS under_way
  FROM (SELECT DISTINCT round_trip_id, departure AS moment FROM legs) JOIN legs USING (round_trip_id)
  WHERE departure <= moment AND date_diff('minute', departure, moment) < crs_elapsed_time
  GROUP BY ALL
)
SELECT round_trip_id, timed_legs, under_way AS peak_aircraft, moment AS peak_at,
       under_way * round_trips_to_breakeven AS fleet_round_trips_to_breakeven
FROM moments
JOIN (SELECT round_trip_id, count(*) AS timed_legs FROM legs GROUP BY ALL) USING (round_trip_id)
JOIN costed_breakeven USING (round_trip_id)
QUALIFY row_number() OVER (PARTITION BY round_trip_id ORDER BY under_way DESC, moment) = 1
