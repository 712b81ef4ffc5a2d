SELECT basket_id, chunk_start, chunk_end,
       CASE WHEN has_rows IS NULL THEN 'empty'
            WHEN n_rows IS NULL THEN 'rejected'
            WHEN chunk_start < '2026-03-01' THEN 'cached'
            ELSE 'fetched' END AS status,
       coalesce(n_rows, 0) AS n_rows, coalesce(volume, 0) AS volume
FROM month_chunks
LEFT JOIN (SELECT DISTINCT basket_id, chunk_start, true AS has_rows FROM chunked_minutes)
    USING (basket_id, chunk_start)
LEFT JOIN stored_chunks USING (basket_id, chunk_start)
