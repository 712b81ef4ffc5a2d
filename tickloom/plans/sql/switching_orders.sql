SELECT ensemble_id, step, tic,
       CASE WHEN step < 10 THEN 'warmup' WHEN rebalance THEN 'rebalance' ELSE 'hold' END AS phase,
       strategy,
       CASE WHEN step < 10 THEN action
            WHEN NOT rebalance THEN 0
            WHEN buy THEN 1e6
            ELSE -coalesce(held, 0) / 100 END AS action
FROM switch_schedule
JOIN (SELECT DISTINCT ensemble_id, tic FROM agent_actions) USING (ensemble_id)
LEFT JOIN (SELECT DISTINCT * FROM agent_actions WHERE isfinite(action))
    USING (ensemble_id, strategy, step, tic)
LEFT JOIN (SELECT * EXCLUDE (held) FROM sparse_orders) USING (ensemble_id, strategy, step, tic)
LEFT JOIN (SELECT DISTINCT * FROM ensemble_holdings WHERE isfinite(held))
    USING (ensemble_id, step, tic)
