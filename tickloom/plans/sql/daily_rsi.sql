SELECT date, tic, rsi_30 FROM daily_indicator_values
