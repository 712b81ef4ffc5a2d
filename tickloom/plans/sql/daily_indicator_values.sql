WITH candles AS (SELECT *, 0 AS basket_id, date AS place FROM read_daily_bars)
SELECT place AS date, * EXCLUDE (basket_id, place, mean_change, mean_move)
FROM ($indicator_formulas)
