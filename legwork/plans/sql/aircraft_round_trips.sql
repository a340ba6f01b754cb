-- uses: aircraft_rotations
WITH RECURSIVE walk AS (
  SELECT tail_num, leg_no, origin, dest, departure, false AS is_return
  FROM aircraft_rotations WHERE leg_no = 1
  UNION ALL
  SELECT n.tail_num, n.leg_no, n.origin, n.dest, n.departure,
         NOT p.is_return AND p.origin <> p.dest AND n.origin = p.dest AND n.dest = p.origin
           AND n.departure <= p.departure + INTERVAL 24 HOUR
  FROM walk AS p JOIN aircraft_rotations AS n ON n.tail_num = p.tail_num AND n.leg_no = p.leg_no + 1
)
SELECT least(origin, dest) || '-' || greatest(origin, dest) AS round_trip_id, count(*) AS timed_legs,
       count(*) FILTER (is_return) AS round_trips,
       count(DISTINCT tail_num) FILTER (is_return) AS aircraft_count
FROM walk
GROUP BY 1
