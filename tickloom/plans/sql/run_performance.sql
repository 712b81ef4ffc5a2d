WITH curves AS (SELECT *, path AS curve FROM read_run_results WHERE account_value > 0)
SELECT * RENAME (curve AS path) FROM ($performance_formulas)
