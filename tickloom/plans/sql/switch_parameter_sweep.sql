WITH rules AS (
    SELECT alpha, unnest([[2, 5, 7], [5], [3, 10]]) AS windows
    FROM (SELECT unnest([1e-1, 3e-1, 5e-1, 7e-1, 9e-1]) AS alpha)
), coming AS (
    SELECT *, lead(account_value) OVER (PARTITION BY ensemble_id, strategy ORDER BY step)
                  - account_value AS next_gain
    FROM usable_points
)
SELECT ensemble_id, alpha, array_to_string(windows, ',') AS windows,
       count(*) FILTER (rebalance) AS n_rebalances, count(*) FILTER (switched) AS n_switches,
       arg_max(strategy, step) AS final_strategy, coalesce(sum(next_gain), 0) AS followed_gain
FROM ($switch_replay) LEFT JOIN coming USING (ensemble_id, strategy, step)
GROUP BY ALL
