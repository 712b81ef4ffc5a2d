WITH frozen AS (
    SELECT basket_id,
           (floor(sum(value))::HUGEINT
               // (count(DISTINCT timestamp::DATE) * max(bars_per_day)))::BIGINT AS threshold
    FROM minute_values JOIN (SELECT basket_id, bars_per_day FROM bar_threshold) USING (basket_id)
    WHERE timestamp < '2026-05-01'
    GROUP BY basket_id
), cut AS (
    SELECT basket_id, timestamp,
           (floor(sum(value) OVER so_far)::HUGEINT // threshold)::BIGINT AS bar_id
    FROM minute_values JOIN frozen USING (basket_id)
    WHERE threshold >= 1
    WINDOW so_far AS (PARTITION BY basket_id ORDER BY timestamp)
), cells AS (
    SELECT * FROM synchronize_minutes JOIN cut USING (basket_id, timestamp)
)
SELECT basket_id, bar_id, tic, threshold,
       CASE WHEN end_time < '2026-05-01' THEN 'kept'
            WHEN start_time >= '2026-05-01' THEN 'inserted'
            ELSE 'extended' END AS status,
       start_time, end_time, duration, open, high, low, close, volume, trade_count, vwap
FROM ($candle_formulas) JOIN frozen USING (basket_id)
