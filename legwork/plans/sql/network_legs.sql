-- uses: flown_legs
SELECT * FROM flown_legs WHERE @proper(origin) AND @proper(dest) AND origin <> dest
