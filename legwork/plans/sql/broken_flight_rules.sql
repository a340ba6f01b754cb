-- The raw flights with one flag per rule.
SELECT *, @date(fl_date) IS NULL AS bad_date,
       NOT (@proper(origin_code) AND @proper(dest_code)) AS bad_iata,
       (@number(cancelled) IN (0, 1)) IS NOT TRUE AS cancelled_not_binary,
       (@number(occupancy_rate) BETWEEN 0 AND 1.2) IS FALSE AS occupancy_out_of_bounds
FROM (SELECT *, @code(origin) AS origin_code, @code(destination) AS dest_code FROM flights)
