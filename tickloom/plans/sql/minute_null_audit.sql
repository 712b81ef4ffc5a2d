WITH cells AS (
    SELECT basket_id, tic, timestamp,
           unnest(['open', 'high', 'low', 'close', 'vwap', 'volume', 'trade_count']) AS field,
           unnest([open, high, low, close, vwap, volume, trade_count]) AS value
    FROM session_grid
    JOIN distinct_members USING (basket_id)
    LEFT JOIN session_minutes USING (basket_id, tic, timestamp)
), counted AS (
    SELECT *, field NOT IN ('volume', 'trade_count') AS is_price,
           count(value) OVER (PARTITION BY basket_id, tic, field ORDER BY timestamp) AS so_far,
           count(value) OVER (PARTITION BY basket_id, tic, field) AS ever
    FROM cells
)
SELECT basket_id, tic, field, count(*) AS n_cells, count(*) - count(value) AS n_missing,
       count(*) FILTER (is_price AND so_far = 0 AND ever > 0) AS n_backfilled,
       count(*) FILTER (is_price AND ever = 0) AS n_null
FROM counted
GROUP BY ALL
