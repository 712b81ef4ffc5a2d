SELECT date, tic, row_number() OVER (ORDER BY date, tic) - 1 AS row_index, * EXCLUDE (date, tic)
FROM read_daily_bars
