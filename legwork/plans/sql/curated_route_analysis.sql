-- uses: flight_revision_merge, ingest_tickets, route_scores
WITH directions AS (
  SELECT least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id, count(*) AS legs,
         count(*) FILTER (arr_delay <= 0) AS on_time
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM flight_revision_merge)
  WHERE cancelled = 0 AND @proper(origin) AND @proper(dest) AND origin <> dest
  GROUP BY origin, dest
), sold AS (
  SELECT least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id, passengers, itin_fare
  FROM (
    SELECT * FROM ingest_tickets
    QUALIFY row_number() OVER (
      PARTITION BY itin_id
      ORDER BY received_at DESC, itin_fare DESC NULLS LAST, passengers DESC NULLS LAST,
               roundtrip DESC, origin DESC, dest DESC
    ) = 1
  )
  WHERE roundtrip = 1 AND @proper(origin) AND @proper(dest) AND origin <> dest
), revenue AS (
  SELECT round_trip_id, sum(passengers * itin_fare) AS earned
  FROM sold JOIN (
    SELECT round_trip_id, count(itin_fare) AS fares, quantile_cont(itin_fare, 0.25) AS low,
           quantile_cont(itin_fare, 0.75) AS high
    FROM sold GROUP BY ALL
  ) USING (round_trip_id)
  WHERE fares < 10 OR itin_fare BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
  GROUP BY ALL
), curated AS (
  SELECT *, 0.5 * @z(operating_profit) + 0.3 * @z(completed_round_trips)
            + 0.2 * @z(on_time_arr_rate) AS score
  FROM (
    SELECT round_trip_id, min(legs) AS completed_round_trips,
           coalesce(max(earned), 0) AS operating_profit, sum(on_time) / sum(legs) AS on_time_arr_rate
    FROM directions LEFT JOIN revenue USING (round_trip_id) GROUP BY ALL
  )
  WINDOW peers AS ()
)
SELECT * FROM (
  SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, round_trip_id) AS curated_rank
  FROM curated
) FULL JOIN (
  SELECT round_trip_id, operating_profit AS raw_profit,
         row_number() OVER (ORDER BY round(score, 9) DESC, round_trip_id) AS raw_rank
  FROM route_scores
) USING (round_trip_id)
