WITH agents AS (
    SELECT path, array_to_string(parts[:-4], '/') AS folder, parts[-2] AS agent
    FROM (SELECT path, string_split(path, '/') AS parts FROM run_files)
    WHERE len(parts) >= 4 AND parts[-3] = 'results' AND parts[-1] = 'progress.csv'
), finals AS (
    SELECT path, arg_max(smoothed, row_no) FILTER (metric = 'train/reward_mean') AS final_reward,
           arg_max(smoothed, row_no) FILTER (metric = 'train/value_loss') AS final_value_loss
    FROM training_curves
    GROUP BY path
), outcomes AS (
    SELECT folder, final_return_pct, max_drawdown_pct FROM run_summary JOIN run_labels USING (path)
)
SELECT * FROM agents LEFT JOIN finals USING (path) LEFT JOIN outcomes USING (folder)
