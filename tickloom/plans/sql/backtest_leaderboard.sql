SELECT run_id, start_date, end_date, count(*) OVER period AS n_runs,
       rank() OVER (period ORDER BY round(cumulative_return, 8) DESC) AS return_rank,
       CASE WHEN sharpe IS NOT NULL THEN rank() OVER (period ORDER BY round(sharpe, 8) DESC) END
           AS sharpe_rank,
       rank() OVER (period ORDER BY round(max_drawdown, 8) DESC) AS drawdown_rank
FROM backtest_report JOIN backtests USING (run_id)
WINDOW period AS (PARTITION BY start_date, end_date)
