-- uses: recommended_routes
SELECT *, operating_profit / completed_round_trips AS profit_per_round_trip,
       0::DOUBLE AS round_trips_to_breakeven
FROM recommended_routes
