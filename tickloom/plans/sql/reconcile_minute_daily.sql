WITH days AS (
    SELECT basket_id, tic, timestamp::DATE AS date, count(*) AS n_minutes,
           arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, timestamp) AS close, coalesce(sum(volume), 0) AS volume
    FROM session_minutes
    GROUP BY ALL
)
SELECT days.*, vendor.day IS NOT NULL AS has_daily,
       days.close / nullif(vendor.close, 0) AS close_ratio,
       days.volume / nullif(vendor.volume, 0) AS volume_ratio
FROM days LEFT JOIN read_daily_bars vendor USING (tic, date)
