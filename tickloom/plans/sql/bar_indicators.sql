WITH candles AS (SELECT *, bar_id AS place FROM bar_ohlcv)
SELECT basket_id, bar_id, tic, macd, boll_ub, boll_lb, rsi_30, cci_30, dx_30, close_30_sma,
       close_60_sma
FROM candles LEFT JOIN ($indicator_formulas) USING (basket_id, tic, place)
