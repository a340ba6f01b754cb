-- uses: network_legs
WITH RECURSIVE links AS (
  SELECT op_carrier, origin, dest FROM network_legs WHERE op_carrier <> 'NAN'
  UNION
  SELECT op_carrier, dest, origin FROM network_legs WHERE op_carrier <> 'NAN'
), reach AS (
  SELECT DISTINCT op_carrier, origin AS airport_code, origin AS reached FROM links
  UNION
  SELECT r.op_carrier, airport_code, dest
  FROM reach AS r JOIN links AS l ON l.op_carrier = r.op_carrier AND l.origin = r.reached
)
SELECT op_carrier, airport_code, min(reached) AS component, count(*) AS component_size
FROM reach
GROUP BY ALL
