SELECT ensemble_id, step, strategy, score, score - lead(score) OVER ranking AS margin
FROM (SELECT *, 0.3 * gain_5 / 5 + 0.7 * account_value AS score FROM trailing_rewards)
WHERE step >= 10
WINDOW ranking AS (PARTITION BY ensemble_id, step ORDER BY round(score, 6) DESC, strategy)
QUALIFY row_number() OVER ranking = 1
