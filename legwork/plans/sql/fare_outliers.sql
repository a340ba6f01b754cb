-- uses: round_trip_tickets
SELECT itin_id, round_trip_id, itin_fare, lower_quartile, upper_quartile,
       CASE WHEN itin_fare < lower_quartile THEN 'low' ELSE 'high' END AS side
FROM round_trip_tickets JOIN (
  SELECT round_trip_id, quantile_cont(itin_fare, 0.25) AS lower_quartile,
         quantile_cont(itin_fare, 0.75) AS upper_quartile
  FROM round_trip_tickets GROUP BY ALL HAVING count(itin_fare) >= 10
) USING (round_trip_id)
WHERE itin_fare NOT BETWEEN lower_quartile - 3 * (upper_quartile - lower_quartile)
                        AND upper_quartile + 3 * (upper_quartile - lower_quartile)
