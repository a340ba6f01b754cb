-- uses: typed_tickets
SELECT * FROM typed_tickets WHERE year = 2019 AND quarter = 1
