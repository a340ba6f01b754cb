-- uses: network_legs
WITH RECURSIVE links AS (
  SELECT origin, dest, count(*) AS legs, median(distance) AS miles
  FROM network_legs WHERE distance > 0 GROUP BY ALL
), nodes AS (
  SELECT origin AS airport_code FROM links UNION SELECT dest FROM links
), busiest AS (
  SELECT origin FROM links GROUP BY origin ORDER BY sum(legs) DESC, origin LIMIT 1
), walks AS (
  SELECT origin AS airport_code, 0 AS steps, 0::DOUBLE AS travelled FROM busiest
  UNION ALL
  SELECT dest, steps + 1, min(travelled + miles)
  FROM walks JOIN links ON origin = airport_code
  WHERE steps < (SELECT count(*) FROM nodes)
  GROUP BY dest, steps
)
SELECT airport_code, (SELECT origin FROM busiest) AS hub, min(steps) AS fewest_legs,
       min(travelled) AS fewest_miles
FROM nodes LEFT JOIN walks USING (airport_code)
GROUP BY airport_code
