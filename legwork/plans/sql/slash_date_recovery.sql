-- uses: typed_reports, route_volume
WITH directions AS (
  SELECT least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id, count(*) AS legs
  FROM typed_reports
  WHERE revision_id IS NULL AND cancelled = 0
    AND date_trunc('quarter', CASE WHEN regexp_full_match(raw_date, '\d\d?/\d\d?/\d\d')
                                   THEN try_strptime(raw_date, '%m/%d/%y') ELSE fl_date END)
        = DATE '2019-01-01'
  GROUP BY origin, dest
), recovered AS (
  SELECT round_trip_id, sum(legs)::BIGINT AS legs_after, min(legs) AS trips_after
  FROM directions GROUP BY ALL
)
SELECT round_trip_id, coalesce(legs, 0) AS legs_before, legs_after,
       coalesce(completed_round_trips, 0) AS trips_before, trips_after
FROM recovered LEFT JOIN route_volume USING (round_trip_id)
WHERE legs_after > coalesce(legs, 0)
