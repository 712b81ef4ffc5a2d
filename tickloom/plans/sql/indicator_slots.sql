-- Fragment: one list per indicator, in ticker order.
list(macd ORDER BY tic), list(boll_ub ORDER BY tic), list(boll_lb ORDER BY tic),
list(rsi_30 ORDER BY tic), list(cci_30 ORDER BY tic), list(dx_30 ORDER BY tic),
list(close_30_sma ORDER BY tic), list(close_60_sma ORDER BY tic)
