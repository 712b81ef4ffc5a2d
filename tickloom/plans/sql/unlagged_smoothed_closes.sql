WITH closes AS (SELECT *, 0 AS basket_id FROM read_daily_bars WHERE close IS NOT NULL)
SELECT * EXCLUDE (basket_id) FROM ($smoothing_formulas)
