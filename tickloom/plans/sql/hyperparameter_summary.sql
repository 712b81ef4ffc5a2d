SELECT start_date, end_date, params.learning_rate, params.ent_coef, params.n_steps,
       params.batch_size, count(*) AS n_runs, avg(cumulative_return) AS mean_return,
       stddev_samp(cumulative_return) AS std_return, median(sharpe) AS median_sharpe,
       min(max_drawdown) AS worst_drawdown
FROM backtest_report JOIN backtests USING (run_id)
GROUP BY ALL
