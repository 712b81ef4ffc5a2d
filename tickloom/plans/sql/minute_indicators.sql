WITH candles AS (SELECT *, timestamp AS place FROM synchronize_minutes)
SELECT basket_id, timestamp, tic, macd, boll_ub, boll_lb,
       CASE WHEN mean_change >= 1e-9 THEN rsi_30 END AS rsi_30, cci_30,
       CASE WHEN mean_move >= 1e-9 THEN dx_30 END AS dx_30, close_30_sma, close_60_sma
FROM candles LEFT JOIN ($indicator_formulas) USING (basket_id, tic, place)
