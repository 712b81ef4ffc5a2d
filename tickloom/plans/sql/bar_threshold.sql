WITH totals AS (
    SELECT basket_id, count(DISTINCT timestamp::DATE) AS n_days, sum(value) AS total,
           any_value(CASE WHEN bars_per_day >= 1 THEN bars_per_day ELSE 10 END) AS bars_per_day
    FROM minute_values JOIN baskets USING (basket_id)
    GROUP BY basket_id
)
SELECT basket_id, n_days, total::DOUBLE AS total_value, bars_per_day,
       (floor(total)::HUGEINT // (n_days * bars_per_day))::BIGINT AS threshold,
       threshold >= 1 AS usable
FROM totals
