WITH sparse AS (SELECT *, 0 AS scope FROM session_minutes)
SELECT * EXCLUDE (scope) FROM ($aligned_cells)
