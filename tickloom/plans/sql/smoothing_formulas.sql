-- Fragment: the four smoothed closes of `closes (basket_id, tic, date, close)`.
SELECT basket_id, date, tic, min(close) OVER last_6 AS close_min,
       max(close) OVER last_6 AS close_max, avg(close) OVER last_6 AS close_mean,
       list_reduce(list(close) OVER series, lambda e, x: 5 / 7 * e + 2 / 7 * x) AS close_ema
FROM closes
WINDOW series AS (PARTITION BY basket_id, tic ORDER BY date), last_6 AS (series ROWS 5 PRECEDING)
