WITH curves AS (SELECT *, run_id AS curve FROM portfolio_value)
SELECT run_id, exp_name, scores.* EXCLUDE (curve)
FROM ($performance_formulas) scores JOIN backtests ON run_id = curve
