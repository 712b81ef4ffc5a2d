SELECT * EXCLUDE (shares) FROM screened_trades
