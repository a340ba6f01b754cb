-- uses: broken_flight_rules
SELECT leg_id, fl_date, origin, destination, cancelled, occupancy_rate, received_at,
       concat_ws(',', CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN bad_iata THEN 'bad_iata' END,
                 CASE WHEN cancelled_not_binary THEN 'cancelled_not_binary' END,
                 CASE WHEN occupancy_out_of_bounds THEN 'occupancy_out_of_bounds' END) AS reasons
FROM broken_flight_rules
WHERE bad_date OR bad_iata OR cancelled_not_binary OR occupancy_out_of_bounds
