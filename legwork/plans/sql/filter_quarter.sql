SELECT * FROM flights WHERE date_trunc('quarter', @date(fl_date)) = DATE '2019-01-01'
