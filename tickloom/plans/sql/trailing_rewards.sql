SELECT *, 1e-4 * (account_value - lag(account_value) OVER curve) AS reward,
       account_value - lag(account_value, 2) OVER curve AS gain_2,
       account_value - lag(account_value, 5) OVER curve AS gain_5,
       account_value - lag(account_value, 7) OVER curve AS gain_7
FROM usable_points
WINDOW curve AS (PARTITION BY ensemble_id, strategy ORDER BY step)
