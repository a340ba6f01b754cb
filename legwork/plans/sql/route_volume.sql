-- uses: legs_by_direction
SELECT round_trip_id, min(legs) AS completed_round_trips,
       sum(on_time_legs) / sum(legs) AS on_time_arr_rate, sum(legs)::BIGINT AS legs,
       sum(miles) AS miles
FROM legs_by_direction
GROUP BY ALL
