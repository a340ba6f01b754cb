-- uses: aircraft_rotations
SELECT airport_code, op_carrier, count(*) AS connections,
       count(*) FILTER (arr_delay IS NULL OR gap - arr_delay < 30) AS at_risk,
       count(DISTINCT (tail_num, leg_no)) AS inbound_legs
FROM (
  SELECT i.dest AS airport_code, i.op_carrier, i.tail_num, i.leg_no, i.arr_delay,
         date_diff('minute', i.departure, o.departure) - i.crs_elapsed_time AS gap
  FROM aircraft_rotations AS i JOIN aircraft_rotations AS o
    ON o.origin = i.dest AND o.op_carrier = i.op_carrier AND o.dest <> i.origin
  WHERE i.crs_elapsed_time > 0 AND i.op_carrier <> 'NAN'
)
WHERE gap BETWEEN 45 AND 180
GROUP BY airport_code, op_carrier
