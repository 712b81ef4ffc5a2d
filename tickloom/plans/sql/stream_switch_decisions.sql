SELECT ensemble_id, step, strategy, switched, switch_window FROM switch_schedule WHERE rebalance
