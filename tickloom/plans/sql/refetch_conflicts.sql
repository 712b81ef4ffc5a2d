WITH minutes AS (
    SELECT basket_id, symbol, timestamp, count(*) AS n_rows, count(DISTINCT fetched_at) AS fetches,
           count(DISTINCT row(open, high, low, close, volume, trade_count, vwap)) AS versions
    FROM minute_bars
    GROUP BY ALL
)
SELECT basket_id, symbol, sum(n_rows)::BIGINT AS n_rows, count(*) AS n_minutes,
       sum(n_rows - fetches)::BIGINT AS n_repeats, count(*) FILTER (fetches > 1) AS n_refetched,
       count(*) FILTER (versions > 1) AS n_revised
FROM minutes
GROUP BY ALL
