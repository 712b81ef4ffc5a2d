WITH sparse AS (SELECT * FROM chunked_minutes)
SELECT * FROM ($complete_chunks)
