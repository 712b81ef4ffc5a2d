SELECT basket_id, chunk_start, count(*) AS n_rows, sum(volume) AS volume
FROM ingest_minute_chunks
GROUP BY ALL
