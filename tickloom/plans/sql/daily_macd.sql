SELECT date, tic, macd FROM daily_indicator_values
