WITH stored AS (
    SELECT *
    FROM ingest_minute_chunks
    WHERE basket_id NOT IN (SELECT basket_id FROM resume_minute_ingest WHERE status = 'rejected')
), panel AS (
    SELECT * REPLACE (coalesce(volume, 0) AS volume, coalesce(trade_count, 0) AS trade_count),
           coalesce((vwap * volume)::DECIMAL(30, 4), 0) AS value
    FROM (SELECT DISTINCT basket_id, timestamp FROM stored)
    JOIN (SELECT DISTINCT basket_id, tic FROM stored) USING (basket_id)
    LEFT JOIN stored USING (basket_id, timestamp, tic)
), thresholds AS (
    SELECT basket_id, floor(sum(value))::HUGEINT // (
        count(DISTINCT timestamp::DATE) * max(if(bars_per_day >= 1, bars_per_day, 10))
    ) AS threshold
    FROM panel JOIN baskets USING (basket_id)
    GROUP BY basket_id
), cells AS (
    SELECT *, (floor(sum(value) OVER so_far)::HUGEINT // threshold)::BIGINT AS bar_id
    FROM panel JOIN thresholds USING (basket_id)
    WHERE threshold >= 1
    WINDOW so_far AS (PARTITION BY basket_id ORDER BY timestamp)
), candles AS (
    SELECT *, bar_id AS place FROM ($candle_formulas)
), unfilled AS (
    SELECT basket_id, bar_id, tic, start_time, end_time, duration, open, high, low, close, volume,
           trade_count, avg_tick_size, vwap, hhi, cs_vol, agg_imbalance, time_sin, time_cos,
           day_sin, day_cos, macd, boll_ub, boll_lb, rsi_30, cci_30, dx_30, close_30_sma,
           close_60_sma, date
    FROM candles
    JOIN ($microstructure_formulas) USING (basket_id, bar_id)
    JOIN ($embedding_formulas) USING (basket_id, bar_id)
    LEFT JOIN ($indicator_formulas) USING (basket_id, tic, place)
)
SELECT coalesce(last(COLUMNS(*) IGNORE NULLS) OVER back, first(COLUMNS(*) IGNORE NULLS) OVER ahead)
FROM unfilled
WINDOW series AS (PARTITION BY basket_id, tic ORDER BY bar_id),
       back AS (series ROWS UNBOUNDED PRECEDING),
       ahead AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
