SELECT * FROM distinct_members JOIN read_daily_bars USING (tic)
