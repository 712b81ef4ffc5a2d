WITH wins AS (
    SELECT ensemble_id, strategy, count(*) AS n FROM switch_schedule WHERE rebalance GROUP BY ALL
)
SELECT ensemble_id, strategy,
       CASE WHEN strategy >= 0 THEN ['Real', 'Max', 'Min', 'Mean', 'EMA'][strategy + 1] END AS name,
       coalesce(n, 0) AS n_selected,
       coalesce(sum(n) OVER (PARTITION BY ensemble_id), 0)::BIGINT AS n_rebalances
FROM (SELECT DISTINCT ensemble_id, strategy FROM candidate_curves)
LEFT JOIN wins USING (ensemble_id, strategy)
