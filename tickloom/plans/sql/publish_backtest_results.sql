WITH published AS (
    SELECT run_id, exp_name,
           CASE WHEN regexp_full_match(exp_name, '[A-Za-z0-9_-]{1,255}') THEN exp_name
                ELSE 'unnamed' END AS name
    FROM backtests SEMI JOIN portfolio_value USING (run_id)
), labelled AS (
    SELECT run_id, exp_name, 'experiments/' || run_id || '/' || name || '/results/results.csv' AS path,
           CASE WHEN count(*) OVER (PARTITION BY name) = 1 THEN name
                ELSE run_id || '/' || name END AS label
    FROM published
)
SELECT run_id, step, exp_name, path, label, date::TIMESTAMP AS date, account_value,
       coalesce(step / nullif(count(*) OVER (PARTITION BY run_id) - 1, 0), 0) AS progress,
       (account_value / nullif(first_value(account_value) OVER run, 0) - 1) * 100 AS cum_return_pct,
       (account_value / nullif(max(account_value) OVER run, 0) - 1) * 100 AS drawdown_pct
FROM portfolio_value JOIN labelled USING (run_id)
WINDOW run AS (PARTITION BY run_id ORDER BY step)
