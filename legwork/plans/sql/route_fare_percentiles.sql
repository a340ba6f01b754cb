-- uses: round_trip_tickets
SELECT round_trip_id, sum(passengers) AS total_passengers,
       sum(itinerary_revenue) / sum(passengers) AS mean_fare,
       min(itin_fare) FILTER (reached >= 0.25 * everyone) AS fare_p25,
       min(itin_fare) FILTER (reached >= 0.5 * everyone) AS fare_p50,
       min(itin_fare) FILTER (reached >= 0.75 * everyone) AS fare_p75
FROM (
  SELECT *, sum(passengers) OVER (PARTITION BY round_trip_id ORDER BY itin_fare) AS reached,
         sum(passengers) OVER (PARTITION BY round_trip_id) AS everyone
  FROM round_trip_tickets WHERE passengers > 0 AND itin_fare > 0
)
GROUP BY round_trip_id
