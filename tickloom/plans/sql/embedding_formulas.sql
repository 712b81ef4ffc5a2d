-- Fragment: the step, text date and time features of each bar of `cells`.
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY basket_id ORDER BY timestamp) AS n FROM cells
), ends AS (
    SELECT basket_id, bar_id, max(timestamp) AS end_time, 2 * pi() * (max(n) % 390) / 390 AS clock,
           2 * pi() * (isodow(max(timestamp)) - 1) / 5 AS week
    FROM numbered
    GROUP BY basket_id, bar_id
)
SELECT basket_id, bar_id, row_number() OVER (PARTITION BY basket_id ORDER BY end_time) - 1 AS step,
       strftime(end_time, '%Y-%m-%d %H:%M:%S') AS date, sin(clock) AS time_sin,
       cos(clock) AS time_cos, sin(week) AS day_sin, cos(week) AS day_cos
FROM ends
