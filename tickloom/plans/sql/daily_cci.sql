SELECT date, tic, cci_30 FROM daily_indicator_values
