WITH parents AS (
    SELECT path, string_split(path, '/')[:-2] AS parts FROM result_paths
), folders AS (
    SELECT path, if(parts[-1] = 'results', parts[:-2], parts) AS segments,
           coalesce(array_to_string(segments, '/'), '') AS folder
    FROM parents
), endings AS (
    SELECT path, depth, array_to_string(segments[-depth:], '/') AS ending
    FROM (SELECT *, unnest(range(1, len(segments) + 1)) AS depth FROM folders)
), shortest AS (
    SELECT path, arg_min(ending, depth) AS ending
    FROM endings own
    WHERE NOT EXISTS (
        SELECT 1
        FROM folders other
        WHERE other.path <> own.path AND ends_with('/' || other.folder, '/' || own.ending)
    )
    GROUP BY path
)
SELECT path, folder, coalesce(ending, folder) AS label FROM folders LEFT JOIN shortest USING (path)
