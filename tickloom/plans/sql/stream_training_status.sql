SELECT split_part(path, '/', -2) AS agent, metric, count(*) AS n_runs, avg(value) AS mean_final,
       min(value) AS min_final, max(value) AS max_final,
       first(path ORDER BY value DESC, path) AS max_path
FROM (
    SELECT * FROM read_training_logs QUALIFY row_no = max(row_no) OVER (PARTITION BY path, metric)
)
GROUP BY ALL
