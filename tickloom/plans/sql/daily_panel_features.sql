-- The daily panel but for its turbulence, which needs a pseudo-inverse.
WITH quotes AS (
    SELECT DISTINCT date, close AS vix
    FROM index_quotes
    WHERE index_name = 'volatility' AND isfinite(close)
), observed AS (
    SELECT *
    FROM read_daily_bars
    LEFT JOIN daily_indicator_values USING (date, tic)
    LEFT JOIN quotes USING (date)
)
SELECT basket_id, date, tic, coalesce(COLUMNS(* EXCLUDE (basket_id, date, tic)), 0)
FROM (SELECT * FROM daily_slots LEFT JOIN observed USING (date, tic))
