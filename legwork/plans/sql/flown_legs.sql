-- uses: flights_engineered
SELECT * FROM flights_engineered WHERE cancelled = 0
