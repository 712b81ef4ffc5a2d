SELECT path, metric, row_no,
       concat_ws('/', nullif(split_part(path, '/', -4), ''), split_part(path, '/', -2)) AS label,
       timesteps, value,
       avg(value) OVER (PARTITION BY path, metric ORDER BY row_no ROWS 2 PRECEDING) AS smoothed
FROM read_training_logs
WHERE timesteps IS NOT NULL AND metric IN (
    'train/reward_mean', 'train/loss', 'train/value_loss', 'train/entropy_loss', 'train/approx_kl',
    'train/explained_variance'
)
