SELECT basket_id, timestamp, symbol AS tic,
       CASE WHEN isfinite(open) AND open >= 0 THEN open END AS open,
       CASE WHEN isfinite(high) AND high >= 0 THEN high END AS high,
       CASE WHEN isfinite(low) AND low >= 0 THEN low END AS low,
       CASE WHEN isfinite(close) AND close >= 0 THEN close END AS close,
       CASE WHEN isfinite(volume) AND volume >= 0 THEN volume END AS volume,
       CASE WHEN trade_count >= 0 THEN trade_count END AS trade_count,
       CASE WHEN isfinite(vwap) AND vwap >= 0 THEN vwap END AS vwap,
       fetched_at
FROM minute_bars JOIN baskets USING (basket_id) SEMI JOIN basket_members USING (basket_id, symbol)
WHERE timestamp >= start_date AND timestamp < end_date
QUALIFY row_number() OVER (PARTITION BY basket_id, symbol, timestamp ORDER BY fetched_at) = 1
