SELECT tic, date,
       CASE WHEN isfinite(open) AND open >= 0 THEN open END AS open,
       CASE WHEN isfinite(high) AND high >= 0 THEN high END AS high,
       CASE WHEN isfinite(low) AND low >= 0 THEN low END AS low,
       CASE WHEN isfinite(close) AND close >= 0 THEN close END AS close,
       CASE WHEN isfinite(volume) AND volume >= 0 THEN volume END AS volume,
       fetched_at, min(fetched_at) OVER (PARTITION BY tic, date) AS first_fetched_at
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY tic, date ORDER BY fetched_at DESC) = 1
