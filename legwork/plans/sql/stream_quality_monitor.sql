-- uses: broken_flight_rules
SELECT *, failing_rows * 10 > row_count AS alert
FROM (
  SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS row_count,
         count(*) FILTER (r.bad_date) AS bad_date, count(*) FILTER (r.bad_iata) AS bad_iata,
         count(*) FILTER (r.cancelled_not_binary) AS cancelled_not_binary,
         count(*) FILTER (r.occupancy_out_of_bounds) AS occupancy_out_of_bounds,
         count(*) FILTER (r.bad_date OR r.bad_iata OR r.cancelled_not_binary
                          OR r.occupancy_out_of_bounds) AS failing_rows
  FROM broken_flight_rules AS r
  GROUP BY 1
)
