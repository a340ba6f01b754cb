-- uses: flown_legs, round_trip_tickets
WITH volume AS (
  SELECT op_carrier, round_trip_id, min(legs) AS completed_round_trips,
         sum(on_time) / sum(legs) AS on_time_arr_rate
  FROM (
    SELECT op_carrier, round_trip_id, leg_dir, count(*) AS legs, count(*) FILTER (on_time_arr) AS on_time
    FROM flown_legs WHERE op_carrier <> 'NAN' GROUP BY ALL
  )
  GROUP BY ALL
), summary AS (
  SELECT volume.*, coalesce(revenue, 0) AS operating_profit
  FROM volume LEFT JOIN (
    SELECT op_carrier, round_trip_id, sum(itinerary_revenue) AS revenue
    FROM round_trip_tickets GROUP BY ALL
  ) USING (op_carrier, round_trip_id)
), scored AS (
  SELECT *, 0.5 * @z(operating_profit) + 0.3 * @z(completed_round_trips)
            + 0.2 * @z(on_time_arr_rate) AS exact_score
  FROM summary
  WINDOW peers AS (PARTITION BY op_carrier)
)
SELECT op_carrier, (row_number() OVER best_first)::INTEGER AS position, round_trip_id,
       completed_round_trips, operating_profit, on_time_arr_rate,
       CASE WHEN abs(exact_score) <= 1e-9 THEN 0 ELSE exact_score END AS score
FROM scored
WINDOW best_first AS (PARTITION BY op_carrier ORDER BY round(exact_score, 9) DESC, round_trip_id)
QUALIFY row_number() OVER best_first <= 5
