-- uses: flown_legs
SELECT round_trip_id, count(occupancy_rate) AS measured_legs, avg(occupancy_rate) AS load_factor,
       avg(occupancy_rate) FILTER (occupancy_rate BETWEEN 0 AND 1.2) AS in_bounds_load_factor
FROM flown_legs
GROUP BY ALL
