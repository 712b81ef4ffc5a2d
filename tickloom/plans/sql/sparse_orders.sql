WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ensemble_id, strategy, step
        ORDER BY CASE WHEN isfinite(action) THEN action END DESC NULLS LAST, tic
    ) AS n
    FROM (SELECT DISTINCT * FROM agent_actions)
)
SELECT ensemble_id, strategy, step, tic, coalesce(held, 0) AS held,
       coalesce(n = 1 AND isfinite(action) AND action >= 0, false) AS buy,
       if(buy, 1e6, -coalesce(held, 0) / 100) AS sparse_action
FROM ranked
LEFT JOIN (SELECT DISTINCT * FROM ensemble_holdings WHERE isfinite(held))
    USING (ensemble_id, step, tic)
