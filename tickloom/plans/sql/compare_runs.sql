SELECT path, step, label, date, account_value,
       coalesce(step / nullif(count(*) OVER (PARTITION BY path) - 1, 0), 0) AS progress,
       (account_value / nullif(first_value(account_value) OVER run, 0) - 1) * 100 AS cum_return_pct,
       (account_value / nullif(max(account_value) OVER run, 0) - 1) * 100 AS drawdown_pct
FROM read_run_results JOIN run_labels USING (path)
WINDOW run AS (PARTITION BY path ORDER BY step)
