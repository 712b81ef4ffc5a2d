WITH points AS (
    SELECT DISTINCT ensemble_id, strategy, step, account_value FROM candidate_curves
), expected AS (
    SELECT ensemble_id, strategy,
           unnest(range(max(max(step)) OVER (PARTITION BY ensemble_id) + 2)) AS step
    FROM points
    GROUP BY ensemble_id, strategy
), first_gaps AS (
    SELECT ensemble_id, min(step) AS first_gap
    FROM expected LEFT JOIN points USING (ensemble_id, strategy, step)
    WHERE account_value IS NULL OR NOT isfinite(account_value)
    GROUP BY ensemble_id
)
SELECT points.* FROM points JOIN first_gaps USING (ensemble_id) WHERE step >= 0 AND step < first_gap
