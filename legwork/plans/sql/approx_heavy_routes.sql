-- uses: flown_legs
SELECT round_trip_id, count(*) AS legs_estimate, (sum(count(*)) OVER ())::BIGINT AS total_legs
FROM flown_legs
GROUP BY round_trip_id
QUALIFY legs_estimate * 1000 >= total_legs * 3
