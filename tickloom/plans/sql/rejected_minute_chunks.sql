WITH sparse AS (
    SELECT * FROM chunked_minutes
), cells AS (
    SELECT basket_id, scope AS chunk_start, tic, field, value
    FROM ($aligned_cells) UNPIVOT INCLUDE NULLS (value FOR field IN (open, high, low, close, vwap))
)
SELECT basket_id, chunk_start, chunk_end, tic, field, count(*) AS n_null
FROM cells JOIN month_chunks USING (basket_id, chunk_start)
WHERE value IS NULL
GROUP BY ALL
