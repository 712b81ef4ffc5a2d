SELECT date, tic, close, high, low, open, volume, (isodow(date) - 1)::INT AS day
FROM upsert_daily_bars
