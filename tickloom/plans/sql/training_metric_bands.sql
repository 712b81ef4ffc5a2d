SELECT split_part(path, '/', -2) AS agent, metric, timesteps, count(*) AS n_runs,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, median(value) AS median_value,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT *
    FROM read_training_logs
    WHERE timesteps IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY path, metric, timesteps)
)
GROUP BY ALL
