SELECT date, tic, dx_30 FROM daily_indicator_values
