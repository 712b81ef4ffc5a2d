WITH records AS (
    SELECT DISTINCT ensemble_id, step, tic,
           CASE WHEN isfinite(shares) THEN shares END AS shares,
           CASE WHEN isfinite(held) THEN held END AS held
    FROM ensemble_trades FULL JOIN ensemble_holdings USING (ensemble_id, step, tic)
), compared AS (
    SELECT *, coalesce(sum(shares) OVER (
               PARTITION BY ensemble_id, tic ORDER BY step
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), 0) AS expected, held - expected AS difference
    FROM records
), recorded AS (
    SELECT * FROM compared WHERE difference IS NOT NULL
)
SELECT now.*, CASE
           WHEN now.held IS NULL THEN 'unrecorded'
           WHEN abs(now.difference) <= 1e-4 THEN 'ok'
           WHEN abs(now.difference - earlier.difference) <= 1e-4 THEN 'carried'
           ELSE 'break'
       END AS status
FROM compared AS now
ASOF LEFT JOIN recorded AS earlier
    ON now.ensemble_id = earlier.ensemble_id AND now.tic = earlier.tic AND now.step > earlier.step
