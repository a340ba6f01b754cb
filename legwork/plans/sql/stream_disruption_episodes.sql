-- uses: scheduled_legs
SELECT origin, min(departure) AS first_moment, max(departure) AS last_moment,
       count(DISTINCT leg_id) AS disrupted_legs
FROM (
  SELECT *, count(*) FILTER (pause > 120) OVER (PARTITION BY origin ORDER BY departure) AS episode
  FROM (
    SELECT origin, departure, leg_id,
           date_diff('minute', lag(departure) OVER (PARTITION BY origin ORDER BY departure), departure)
             AS pause
    FROM scheduled_legs WHERE (cancelled = 1 OR dep_delay >= 60) AND @proper(origin)
  )
)
GROUP BY origin, episode
