SELECT tic, count(*) OVER (PARTITION BY tic) AS n_days, date AS last_date, * EXCLUDE (date, tic)
FROM unlagged_smoothed_closes
QUALIFY date = max(date) OVER (PARTITION BY tic)
