SELECT path
FROM (SELECT path, ends_with(path, '/results/results.csv') AS preferred FROM run_files)
WHERE ends_with(path, '/results.csv')
QUALIFY preferred = bool_or(preferred) OVER (PARTITION BY split_part(path, '/', 1))
