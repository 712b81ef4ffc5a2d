-- Fragment: all indicators of `candles (basket_id, tic, place, high, low, close)`.
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT basket_id, tic, place, close, (high + low + close) / 3 AS typical,
           row_number() OVER series AS n,
           coalesce(close - lag(close) OVER series, 0) AS change,
           coalesce(high - lag(high) OVER series, 0) AS up,
           coalesce(lag(low) OVER series - low, 0) AS down
    FROM candles
    WHERE high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    WINDOW series AS (PARTITION BY basket_id, tic ORDER BY place)
), sums AS (
    SELECT basket_id, tic, n, close AS fast, 1e0 AS fast_weight, close AS slow, 1e0 AS slow_weight,
           0e0 AS gains, 0e0 AS losses, 0e0 AS plus, 0e0 AS minus, 1e0 AS weight
    FROM moves
    WHERE n = 1
    UNION ALL
    SELECT m.basket_id, m.tic, m.n,
           fast * 11 / 13 + close, fast_weight * 11 / 13 + 1,
           slow * 25 / 27 + close, slow_weight * 25 / 27 + 1,
           gains * 29 / 30 + greatest(change, 0), losses * 29 / 30 + greatest(-change, 0),
           plus * 29 / 30 + if(up > down AND up > 0, up, 0),
           minus * 29 / 30 + if(down > up AND down > 0, down, 0),
           weight * 29 / 30 + 1
    FROM sums s JOIN moves m ON m.basket_id = s.basket_id AND m.tic = s.tic AND m.n = s.n + 1
), rolling AS (
    SELECT *, avg(close) OVER last_20 AS middle, stddev_samp(close) OVER last_20 AS spread,
           avg(close) OVER last_30 AS close_30_sma, avg(close) OVER last_60 AS close_60_sma,
           avg(typical) OVER last_30 AS centre, list(typical) OVER last_30 AS recent
    FROM moves
    WINDOW series AS (PARTITION BY basket_id, tic ORDER BY n),
           last_20 AS (series ROWS 19 PRECEDING),
           last_30 AS (series ROWS 29 PRECEDING),
           last_60 AS (series ROWS 59 PRECEDING)
), deviations AS (
    SELECT *, list_avg([abs(price - centre) FOR price IN recent]) AS deviation FROM rolling
)
SELECT basket_id, tic, place, fast / fast_weight - slow / slow_weight AS macd,
       middle + 2 * spread AS boll_ub, middle - 2 * spread AS boll_lb,
       100 * gains / nullif(gains + losses, 0) AS rsi_30,
       CASE WHEN deviation > 1e-12 * typical THEN (typical - centre) / (0.015 * deviation) END
           AS cci_30,
       100 * abs(plus - minus) / nullif(plus + minus, 0) AS dx_30,
       close_30_sma, close_60_sma,
       (gains + losses) / weight AS mean_change, (plus + minus) / weight AS mean_move
FROM deviations JOIN sums USING (basket_id, tic, n)
