SELECT path, string_split(lines[1], ',') AS header, lines[2:] AS data_lines
FROM (
    SELECT path, [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines
    FROM run_files
)
