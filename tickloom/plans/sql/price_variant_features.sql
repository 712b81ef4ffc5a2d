-- The smoothed copies of the daily panel but for their turbulence.
WITH closes AS (
    SELECT * FROM daily_panel_features
), lagged AS (
    SELECT basket_id, date, tic, replace(name, 'close_', '') AS variant,
           lag(value) OVER (PARTITION BY basket_id, tic, name ORDER BY date) AS smoothed
    FROM ($smoothing_formulas)
    UNPIVOT (value FOR name IN (close_min, close_max, close_mean, close_ema))
)
SELECT basket_id, variant, closes.* EXCLUDE (basket_id) REPLACE (smoothed AS close)
FROM closes JOIN lagged USING (basket_id, date, tic)
WHERE smoothed IS NOT NULL
