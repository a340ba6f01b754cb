-- uses: operating_margin
SELECT round_trip_id, operating_profit, score,
       row_number() OVER (ORDER BY round(score, 9) DESC, round_trip_id) <= 5 AS recommended,
       operating_profit / completed_round_trips AS profit_per_round_trip,
       coalesce(60000000 / nullif(profit_per_round_trip, 0), 0) AS round_trips_to_breakeven
FROM (
  SELECT *, 0.5 * @z(operating_profit) + 0.3 * @z(completed_round_trips)
            + 0.2 * @z(on_time_arr_rate) AS score
  FROM operating_margin JOIN route_volume USING (round_trip_id, completed_round_trips)
  WINDOW peers AS ()
)
