WITH market AS (
    SELECT DISTINCT date, close
    FROM index_quotes
    WHERE index_name = 'market' AND isfinite(close) AND close > 0
), points AS (
    SELECT *, account_value / nullif(lag(account_value) OVER run, 0) - 1 AS r,
           close / lag(close) OVER run - 1 AS b
    FROM portfolio_value JOIN market USING (date)
    WINDOW run AS (PARTITION BY run_id ORDER BY step)
)
SELECT run_id, count(*) AS n_points,
       arg_max(account_value, step) / nullif(arg_min(account_value, step), 0) - 1 AS run_return,
       arg_max(close, step) / arg_min(close, step) - 1 AS index_return,
       run_return - index_return AS excess_return,
       covar_samp(r, b) / nullif(var_samp(b) FILTER (r IS NOT NULL), 0) AS beta,
       sqrt(252) * stddev_samp(r - b) AS tracking_error
FROM points
GROUP BY run_id
