WITH points AS (
    SELECT *, max(account_value) OVER run AS peak, row_number() OVER run AS n,
           lag(step) OVER run AS step_before, lead(step) OVER run AS step_after
    FROM read_run_results
    WHERE account_value > 0
    WINDOW run AS (PARTITION BY path ORDER BY step)
), below AS (
    SELECT *, n - row_number() OVER (PARTITION BY path ORDER BY step) AS stretch
    FROM points
    WHERE account_value < peak
)
SELECT path, min(step_before) AS peak_step, first(step ORDER BY account_value, step) AS trough_step,
       last(step_after ORDER BY step) AS recovery_step, count(*) AS n_points,
       (min(account_value) / max(peak) - 1) * 100 AS depth_pct
FROM below
GROUP BY path, stretch
