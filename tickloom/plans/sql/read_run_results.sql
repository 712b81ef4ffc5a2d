SELECT path, row_no AS step,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
            THEN try_strptime(time_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS date,
       $finite_number AS account_value
FROM (
    SELECT *, fields[list_position(header, 'date')] AS time_text,
           fields[list_position(header, 'account_value')] AS field
    FROM file_records JOIN result_paths USING (path)
    WHERE list_contains(header, 'account_value')
)
