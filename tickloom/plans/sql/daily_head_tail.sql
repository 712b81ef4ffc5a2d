WITH ranked AS (
    SELECT *, 'head' AS side, row_number() OVER (PARTITION BY basket_id ORDER BY date, tic) AS n
    FROM member_days
    UNION ALL
    SELECT *, 'tail', row_number() OVER (PARTITION BY basket_id ORDER BY date DESC, tic DESC)
    FROM member_days
)
SELECT basket_id, side, n::INT AS row_rank, date, tic, open, high, low, close, volume
FROM ranked
WHERE n <= 5
