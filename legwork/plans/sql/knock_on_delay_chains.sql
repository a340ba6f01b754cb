-- uses: aircraft_rotations
SELECT tail_num, min(departure) AS root_departure, arg_min(leg_id, leg_no) AS root_leg_id,
       arg_min(origin, leg_no) AS root_origin, count(*) - 1 AS later_legs,
       sum(dep_delay) FILTER (takes_delay) AS knock_on_minutes
FROM (
  SELECT *, count(*) FILTER (NOT takes_delay) OVER (PARTITION BY tail_num ORDER BY leg_no) AS chain_no
  FROM (
    SELECT *, (connected AND departure::DATE = lag(departure::DATE) OVER rotation
               AND lag(arr_delay) OVER rotation >= 15 AND dep_delay >= 15) IS TRUE AS takes_delay
    FROM aircraft_rotations
    WINDOW rotation AS (PARTITION BY tail_num ORDER BY leg_no)
  )
)
GROUP BY tail_num, chain_no
HAVING count(*) > 1
