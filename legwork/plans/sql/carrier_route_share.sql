-- uses: flown_legs
SELECT round_trip_id, sum(legs)::BIGINT AS flown_legs, count(*) AS carrier_count,
       first(op_carrier ORDER BY legs DESC, op_carrier) AS leader, max(part) AS leader_share,
       sum(part * part) AS concentration
FROM (
  SELECT round_trip_id, op_carrier, count(*) AS legs,
         count(*) / sum(count(*)) OVER (PARTITION BY round_trip_id) AS part
  FROM flown_legs WHERE op_carrier <> 'NAN' GROUP BY round_trip_id, op_carrier
)
GROUP BY round_trip_id
