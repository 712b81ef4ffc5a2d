SELECT path, label, count(*) AS n_points, last(cum_return_pct ORDER BY step) AS final_return_pct,
       min(drawdown_pct) AS max_drawdown_pct
FROM compare_runs
GROUP BY path, label
