SELECT @code(iata_code) AS iata_code, @text(airport) AS airport, @text(city) AS city,
       @text(state) AS state, @text(country) AS country
FROM airports
