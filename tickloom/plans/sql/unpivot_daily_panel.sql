SELECT basket_id, date, tic, open, high, low, close, volume
FROM daily_slots LEFT JOIN read_daily_bars USING (tic, date)
