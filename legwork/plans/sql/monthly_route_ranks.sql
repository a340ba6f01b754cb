-- uses: flown_legs
WITH ranked AS (
  SELECT month_start, round_trip_id, min(legs) AS completed_round_trips,
         rank() OVER (PARTITION BY month_start ORDER BY min(legs) DESC) AS route_rank
  FROM (
    SELECT date_trunc('month', fl_date)::DATE AS month_start, round_trip_id, leg_dir, count(*) AS legs
    FROM flown_legs GROUP BY ALL
  )
  GROUP BY month_start, round_trip_id
)
SELECT r.*, p.route_rank AS previous_rank, p.route_rank - r.route_rank AS places_gained
FROM ranked AS r LEFT JOIN ranked AS p
  ON p.round_trip_id = r.round_trip_id AND p.month_start + INTERVAL 1 MONTH = r.month_start
