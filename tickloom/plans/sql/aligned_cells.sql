-- Fragment: `sparse` on its grid, filled within each basket and `scope`.
WITH grid AS (
    SELECT basket_id, scope, date + to_minutes(unnest(range(570, 961))) AS timestamp
    FROM (SELECT DISTINCT basket_id, scope, timestamp::DATE AS date FROM sparse)
), tickers AS (
    SELECT DISTINCT basket_id, scope, tic FROM sparse
)
SELECT basket_id, timestamp, tic, scope,
       coalesce(last(open IGNORE NULLS) OVER back, first(open IGNORE NULLS) OVER ahead) AS open,
       coalesce(last(high IGNORE NULLS) OVER back, first(high IGNORE NULLS) OVER ahead) AS high,
       coalesce(last(low IGNORE NULLS) OVER back, first(low IGNORE NULLS) OVER ahead) AS low,
       coalesce(last(close IGNORE NULLS) OVER back, first(close IGNORE NULLS) OVER ahead) AS close,
       coalesce(volume, 0) AS volume,
       coalesce(trade_count, 0) AS trade_count,
       coalesce(last(vwap IGNORE NULLS) OVER back, first(vwap IGNORE NULLS) OVER ahead) AS vwap,
       fetched_at IS NOT NULL AS observed
FROM grid
JOIN tickers USING (basket_id, scope)
LEFT JOIN sparse USING (basket_id, scope, tic, timestamp)
WINDOW series AS (PARTITION BY basket_id, scope, tic ORDER BY timestamp),
       back AS (series ROWS UNBOUNDED PRECEDING),
       ahead AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
