WITH points AS (
    SELECT *, (account_value / max(account_value) OVER curve - 1) * 100 AS drawdown
    FROM (SELECT DISTINCT * FROM candidate_curves)
    WHERE isfinite(account_value) AND account_value > 0
    WINDOW curve AS (PARTITION BY ensemble_id, strategy ORDER BY step)
)
SELECT ensemble_id, strategy, count(*) AS n_points, max(step) AS last_step,
       (arg_max(account_value, step) / arg_min(account_value, step) - 1) * 100 AS return_pct,
       arg_max(drawdown, step) AS drawdown_pct, min(drawdown) AS max_drawdown_pct
FROM points
GROUP BY ensemble_id, strategy
