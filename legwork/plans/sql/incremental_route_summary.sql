-- uses: flown_legs, round_trip_tickets
WITH loads AS (
  SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS load_month,
         epoch_us(load_month + INTERVAL 1 MONTH) AS month_end
  FROM (SELECT received_at FROM flights UNION ALL SELECT received_at FROM tickets)
), volume AS (
  SELECT load_month, round_trip_id, min(legs) AS completed_round_trips,
         sum(on_time) / sum(legs) AS on_time_arr_rate
  FROM (
    SELECT load_month, round_trip_id, leg_dir, count(*) AS legs, count(*) FILTER (on_time_arr) AS on_time
    FROM flown_legs JOIN loads ON epoch_us(received_at) < month_end GROUP BY ALL
  )
  GROUP BY ALL
), revenue AS (
  SELECT load_month, round_trip_id, coalesce(sum(itinerary_revenue), 0) AS total_revenue
  FROM round_trip_tickets JOIN loads ON epoch_us(received_at) < month_end GROUP BY ALL
)
SELECT load_month, round_trip_id, completed_round_trips, total_revenue, on_time_arr_rate,
       0::DOUBLE AS operating_cost, coalesce(total_revenue, 0) AS operating_profit
FROM volume LEFT JOIN revenue USING (load_month, round_trip_id)
