-- uses: flown_legs
SELECT round_trip_id, cause, count(*) AS affected_legs, sum(delay) AS delay_minutes,
       sum(delay) / sum(sum(delay)) OVER (PARTITION BY round_trip_id) AS minute_share
FROM flown_legs UNPIVOT (
  delay FOR cause IN (carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay)
)
WHERE delay > 0
GROUP BY round_trip_id, cause
