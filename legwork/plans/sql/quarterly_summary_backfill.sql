-- uses: typed_reports, typed_tickets
WITH volume AS (
  SELECT year, quarter, round_trip_id, min(legs) AS completed_round_trips,
         sum(on_time) / sum(legs) AS on_time_arr_rate
  FROM (
    SELECT year(fl_date) AS year, quarter(fl_date) AS quarter, origin, dest,
           least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id,
           count(*) AS legs, count(*) FILTER (arr_delay <= 0) AS on_time
    FROM typed_reports WHERE revision_id IS NULL AND cancelled = 0 AND fl_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
  )
  GROUP BY ALL
), revenue AS (
  SELECT year, quarter, least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id,
         coalesce(sum(passengers * itin_fare), 0) AS total_revenue
  FROM typed_tickets WHERE roundtrip = 1 GROUP BY ALL
)
SELECT year::INTEGER AS year, quarter::INTEGER AS quarter, round_trip_id, completed_round_trips,
       total_revenue, on_time_arr_rate, 0::DOUBLE AS operating_cost,
       coalesce(total_revenue, 0) AS operating_profit
FROM volume LEFT JOIN revenue USING (year, quarter, round_trip_id)
