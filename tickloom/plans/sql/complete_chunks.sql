-- Fragment: the aligned cells of those chunks of `sparse` in which no null remains.
SELECT * EXCLUDE (observed) RENAME (scope AS chunk_start)
FROM ($aligned_cells)
QUALIFY bool_and(open + high + low + close + vwap IS NOT NULL) OVER (PARTITION BY basket_id, scope)
