WITH utc_rows AS (SELECT DISTINCT basket_id, symbol, timestamp FROM minute_bars)
SELECT basket_id, symbol, timestamp AS last_seen,
       lead(timestamp) OVER (PARTITION BY basket_id, symbol, timestamp::DATE ORDER BY timestamp)
           AS next_seen,
       date_diff('minute', last_seen, next_seen) - 1 AS n_missing
FROM ($regular_hours)
QUALIFY n_missing >= 15
