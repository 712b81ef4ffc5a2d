SELECT basket_id, timestamp, value::DOUBLE AS traded_value,
       (sum(value) OVER so_far)::DOUBLE AS running_value,
       (floor(sum(value) OVER so_far)::HUGEINT // threshold)::BIGINT AS bar_id
FROM minute_values JOIN bar_threshold USING (basket_id)
WHERE usable
WINDOW so_far AS (PARTITION BY basket_id ORDER BY timestamp)
