SELECT date, tic, close_30_sma, close_60_sma, boll_ub, boll_lb FROM daily_indicator_values
