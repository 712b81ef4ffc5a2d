WITH sparse AS (
    SELECT * FROM chunked_minutes WHERE fetched_at < '2026-05-01'
), first_run AS (
    SELECT DISTINCT basket_id, chunk_start, true AS was_stored FROM ($complete_chunks)
), arrivals AS (
    SELECT basket_id, chunk_start, chunk_end,
           count(*) FILTER (fetched_at >= '2026-05-01') AS new_rows
    FROM chunked_minutes
    GROUP BY ALL
)
SELECT basket_id, chunk_start, chunk_end,
       CASE WHEN was_stored IS NULL THEN 'added' WHEN new_rows > 0 THEN 'rewritten' ELSE 'kept' END
           AS status,
       new_rows, n_rows, volume
FROM stored_chunks
JOIN arrivals USING (basket_id, chunk_start)
LEFT JOIN first_run USING (basket_id, chunk_start)
