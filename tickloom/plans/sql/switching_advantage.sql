WITH gains AS (
    SELECT ensemble_id, step, strategy AS candidate,
           coalesce(account_value - lag(account_value) OVER curve, 0) AS gain
    FROM usable_points
    WINDOW curve AS (PARTITION BY ensemble_id, strategy ORDER BY step)
), in_force AS (
    SELECT ensemble_id, step,
           lag(strategy, 1, 0) OVER (PARTITION BY ensemble_id ORDER BY step) AS strategy
    FROM switch_schedule
), per_step AS (
    SELECT ensemble_id, step, strategy, avg(gain) AS mean,
           coalesce(sum(gain) FILTER (candidate = strategy), 0) AS followed
    FROM in_force JOIN gains USING (ensemble_id, step)
    GROUP BY ALL
)
SELECT ensemble_id, step, strategy, sum(followed) OVER so_far AS followed_gain,
       sum(mean) OVER so_far AS mean_gain, sum(followed - mean) OVER so_far AS advantage
FROM per_step
WINDOW so_far AS (PARTITION BY ensemble_id ORDER BY step)
