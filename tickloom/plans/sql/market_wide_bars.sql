WITH market AS (
    SELECT *, coalesce((vwap * volume)::DECIMAL(30, 4), 0) AS value
    FROM session_minutes
    QUALIFY row_number() OVER (PARTITION BY tic, timestamp ORDER BY fetched_at, basket_id) = 1
), cut AS (
    SELECT *, (floor(sum(value) OVER (ORDER BY timestamp))::HUGEINT // (
        SELECT nullif(floor(sum(value))::HUGEINT // (10 * count(DISTINCT timestamp::DATE)), 0)
        FROM market
    ))::BIGINT AS bar_id
    FROM market
)
SELECT bar_id, tic, min(min(timestamp)) OVER bar AS start_time,
       max(max(timestamp)) OVER bar AS end_time, arg_min(open, timestamp) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, timestamp) AS close,
       coalesce(sum(volume), 0) AS volume, sum(value)::DOUBLE AS traded_value
FROM cut
WHERE bar_id IS NOT NULL
GROUP BY bar_id, tic
WINDOW bar AS (PARTITION BY bar_id)
