-- uses: route_summary
SELECT count(*) AS row_count,
       avg(operating_profit) AS operating_profit_mean,
       stddev_pop(operating_profit) AS operating_profit_deviation,
       avg(completed_round_trips) AS completed_round_trips_mean,
       stddev_pop(completed_round_trips) AS completed_round_trips_deviation,
       avg(on_time_arr_rate) AS on_time_arr_rate_mean,
       stddev_pop(on_time_arr_rate) AS on_time_arr_rate_deviation
FROM route_summary
