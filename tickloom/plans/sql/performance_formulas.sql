-- Fragment: the scores of `curves (curve, step, account_value)`.
WITH points AS (
    SELECT *, account_value / nullif(lag(account_value) OVER run, 0) - 1 AS ret,
           account_value / nullif(max(account_value) OVER run, 0) - 1 AS drawdown
    FROM curves
    WINDOW run AS (PARTITION BY curve ORDER BY step)
)
SELECT curve, count(*) AS n_steps, arg_max(account_value, step) AS final_value,
       final_value / nullif(arg_min(account_value, step), 0) - 1 AS cumulative_return,
       CASE WHEN cumulative_return >= -1 AND n_steps > 1
            THEN nullif((1 + cumulative_return) ^ (252 / (n_steps - 1)), 'infinity') - 1
       END AS annual_return,
       sqrt(252) * stddev_samp(ret) AS annual_volatility,
       sqrt(252) * avg(ret) / nullif(stddev_samp(ret), 0) AS sharpe,
       min(drawdown) AS max_drawdown
FROM points
GROUP BY curve
