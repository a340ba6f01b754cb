-- uses: flown_legs, route_volume
SELECT round_trip_id, forward_legs, reverse_legs, completed_round_trips,
       least(forward_legs, reverse_legs) AS strict_round_trips,
       forward_legs + reverse_legs - 2 * strict_round_trips AS unpaired_legs
FROM route_volume JOIN (
  SELECT round_trip_id, count(*) FILTER (origin <= dest) AS forward_legs,
         count(*) FILTER (origin > dest) AS reverse_legs
  FROM flown_legs GROUP BY ALL
) USING (round_trip_id)
