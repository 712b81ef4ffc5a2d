WITH rules AS (SELECT 3e-1 AS alpha, [2, 5, 7] AS windows)
SELECT ensemble_id, step, rebalance, switched, strategy, switch_window FROM ($switch_replay)
