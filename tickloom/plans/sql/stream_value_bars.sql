WITH cut AS (
    SELECT *, (floor(
        sum(coalesce((vwap * volume)::DECIMAL(30, 4), 0))
            OVER (PARTITION BY basket_id ORDER BY timestamp)
    )::HUGEINT // 10000000)::BIGINT AS bar_id
    FROM session_minutes
)
SELECT basket_id, bar_id, tic, min(min(timestamp)) OVER bar AS start_time,
       max(max(timestamp)) OVER bar AS end_time, arg_min(open, timestamp) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       coalesce(sum(volume), 0) AS volume
FROM cut
GROUP BY basket_id, bar_id, tic
WINDOW bar AS (PARTITION BY basket_id, bar_id)
