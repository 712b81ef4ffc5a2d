SELECT path, header, unnest(range(len(data_lines))) AS row_no,
       string_split(unnest(data_lines), ',') AS fields
FROM file_lines
