WITH trials AS (
    SELECT *, (floor(total)::HUGEINT // (n_days * bars_per_day))::BIGINT AS threshold
    FROM (
        SELECT basket_id, sum(value) AS total, count(DISTINCT timestamp::DATE) AS n_days,
               unnest([1, 5, 10, 30, 78]) AS bars_per_day
        FROM minute_values
        GROUP BY basket_id
    )
), cut AS (
    SELECT *, (floor(sum(value) OVER so_far)::HUGEINT // threshold)::BIGINT AS bar_id
    FROM minute_values JOIN trials USING (basket_id)
    WHERE threshold >= 1
    WINDOW so_far AS (PARTITION BY basket_id, bars_per_day ORDER BY timestamp)
), bars AS (
    SELECT basket_id, bars_per_day, threshold, bar_id, count(*) AS duration,
           count(DISTINCT timestamp::DATE) AS n_dates
    FROM cut
    GROUP BY ALL
)
SELECT basket_id, bars_per_day, threshold, count(*) AS n_bars,
       max(bar_id) + 1 - count(*) AS n_skipped, count(*) FILTER (n_dates > 1) AS n_overnight,
       median(duration) AS median_duration, max(duration) AS max_duration
FROM bars
GROUP BY ALL
