-- Tickets of all periods, cleaned.
SELECT itin_id,
       CASE WHEN @number(t.year) % 1 = 0 THEN try_cast(@number(t.year) AS BIGINT) END AS year,
       CASE WHEN @number(t.quarter) % 1 = 0 THEN try_cast(@number(t.quarter) AS BIGINT) END AS quarter,
       @code(op_carrier) AS op_carrier, @code(origin) AS origin, @code(destination) AS dest,
       coalesce(try_cast(trunc(@number(roundtrip)) AS BIGINT), 0) AS roundtrip,
       @number(passengers) AS passengers, @number(itin_fare) AS itin_fare,
       @number(distance) AS distance, received_at
FROM tickets AS t
