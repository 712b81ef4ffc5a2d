WITH cells AS (
    SELECT *, fields[list_position(header, metric)] AS field,
           fields[list_position(header, 'time/total_timesteps')] AS count_text
    FROM (SELECT *, unnest(list_distinct(header)) AS metric FROM file_records)
    WHERE ends_with(path, '/progress.csv') AND metric NOT IN ('', 'time/total_timesteps')
)
SELECT path, row_no, metric,
       CASE WHEN regexp_full_match(count_text, '[0-9]{1,18}') THEN count_text::BIGINT END
           AS timesteps,
       $finite_number AS value
FROM cells
WHERE value IS NOT NULL
