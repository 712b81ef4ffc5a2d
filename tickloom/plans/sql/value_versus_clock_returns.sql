WITH samples AS (
    SELECT basket_id, tic, 'value' AS sampling, end_time AS timestamp, close FROM bar_ohlcv
    UNION ALL
    SELECT basket_id, tic, 'clock', timestamp, close
    FROM bar_cells
    WHERE list_contains(range(609, 961, 39), hour(timestamp) * 60 + minute(timestamp))
), returns AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY basket_id, tic, sampling ORDER BY timestamp))
               AS ret
    FROM samples
    WHERE close > 0
), centred AS (
    SELECT *, ret - avg(ret) OVER (PARTITION BY basket_id, tic, sampling) AS d FROM returns
)
SELECT basket_id, tic, sampling, count(ret) AS n_returns, stddev_samp(ret) AS std_return,
       CASE WHEN std_return >= 1e-9 THEN avg(d ^ 3) / avg(d ^ 2) ^ 1.5 END AS skewness,
       CASE WHEN std_return >= 1e-9 THEN avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3 END AS excess_kurtosis
FROM (SELECT DISTINCT basket_id, tic, sampling FROM samples)
LEFT JOIN centred USING (basket_id, tic, sampling)
GROUP BY basket_id, tic, sampling
