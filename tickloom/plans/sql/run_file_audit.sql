SELECT path,
       CASE WHEN ends_with(path, '/results.csv') THEN 'result'
            WHEN ends_with(path, '/progress.csv') THEN 'log'
            ELSE 'other' END AS kind,
       CASE WHEN kind <> 'log' AND selected IS NULL THEN 'ignored'
            WHEN header IS NULL THEN 'empty'
            WHEN NOT list_contains(header, needed) THEN 'missing_column'
            WHEN len(data_lines) = 0 THEN 'no_rows'
            ELSE 'ok' END AS status,
       CASE WHEN status <> 'ignored' THEN coalesce(len(data_lines), 0) END AS n_lines,
       CASE WHEN status <> 'ignored' THEN coalesce(len(ragged), 0) END AS n_ragged
FROM (
    SELECT *,
           [line FOR line IN data_lines IF len(string_split(line, ',')) <> len(header)] AS ragged,
           if(ends_with(path, '/progress.csv'), 'time/total_timesteps', 'account_value') AS needed
    FROM file_lines
)
LEFT JOIN (SELECT path, true AS selected FROM result_paths) USING (path)
