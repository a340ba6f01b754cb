-- uses: network_legs, route_revenue
WITH links AS (
  SELECT origin, dest, count(*) AS legs FROM network_legs GROUP BY ALL
), markets AS (
  SELECT * FROM (SELECT *, left(round_trip_id, 3) AS a, substr(round_trip_id, 5) AS b FROM route_revenue)
  WHERE @proper(a) AND @proper(b) AND a <> b
    AND round_trip_id NOT IN (SELECT round_trip_id FROM network_legs)
), connections AS (
  SELECT round_trip_id, w.dest AS via, least(w.legs, x.legs, y.legs, z.legs) AS strength
  FROM markets
  JOIN links AS w ON w.origin = a
  JOIN links AS x ON x.origin = w.dest AND x.dest = b
  JOIN links AS y ON y.origin = b AND y.dest = w.dest
  JOIN links AS z ON z.origin = w.dest AND z.dest = a
)
SELECT round_trip_id, total_revenue, count(via) AS connection_count,
       first(via ORDER BY strength DESC, via) AS best_via, max(strength) AS best_strength
FROM markets LEFT JOIN connections USING (round_trip_id)
GROUP BY round_trip_id, total_revenue
