WITH returns AS (
    SELECT run_id, step, ln(CASE WHEN account_value > 0 THEN account_value END) AS log_value,
           account_value / nullif(lag(account_value) OVER (PARTITION BY run_id ORDER BY step), 0)
               - 1 AS ret
    FROM portfolio_value
), centred AS (
    SELECT *, ret - avg(ret) OVER (PARTITION BY run_id) AS gap FROM returns
), totals AS (
    SELECT run_id, count(ret) AS n_returns, avg(ret) AS mean, stddev_samp(ret) AS spread,
           coalesce(sum(ret) FILTER (ret > 0), 0) AS gains, -sum(ret) FILTER (ret < 0) AS losses,
           sqrt(sum(ret * ret) FILTER (ret < 0) / count(ret)) AS downside,
           CASE WHEN stddev_samp(log_value) >= 1e-9 THEN corr(log_value, step) ^ 2 END AS stability,
           avg(gap ^ 2) AS m2, avg(gap ^ 3) AS m3, avg(gap ^ 4) AS m4,
           abs(quantile_cont(ret, 0.05)) AS low_tail, abs(quantile_cont(ret, 0.95)) AS high_tail
    FROM centred
    GROUP BY run_id
)
SELECT run_id, n_returns,
       CASE WHEN downside >= 1e-9 THEN sqrt(252) * mean / downside END AS sortino,
       CASE WHEN losses >= 1e-9 THEN gains / losses END AS omega,
       stability,
       CASE WHEN spread >= 1e-9 THEN m3 / m2 ^ 1.5 END AS skewness,
       CASE WHEN spread >= 1e-9 THEN m4 / m2 ^ 2 - 3 END AS excess_kurtosis,
       CASE WHEN low_tail >= 1e-9 THEN high_tail / low_tail END AS tail_ratio,
       mean - 2 * spread AS value_at_risk,
       CASE WHEN -max_drawdown >= 1e-9 THEN annual_return / -max_drawdown END AS calmar
FROM totals JOIN backtest_report USING (run_id)
