WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT basket_id, timestamp, value, threshold,
           row_number() OVER (PARTITION BY basket_id ORDER BY timestamp) AS n
    FROM minute_values JOIN bar_threshold USING (basket_id)
    WHERE usable
), walk AS (
    SELECT basket_id, n, timestamp, 0::BIGINT AS bar_no, value AS total,
           value >= threshold AS full_bar
    FROM minutes
    WHERE n = 1
    UNION ALL
    SELECT m.basket_id, m.n, m.timestamp, bar_no + full_bar::INT, if(full_bar, 0, total) + value,
           if(full_bar, 0, total) + value >= threshold
    FROM walk w JOIN minutes m ON m.basket_id = w.basket_id AND m.n = w.n + 1
)
SELECT basket_id, bar_no, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS duration, max(total)::DOUBLE AS traded_value, bool_or(full_bar) AS complete
FROM walk
GROUP BY ALL
