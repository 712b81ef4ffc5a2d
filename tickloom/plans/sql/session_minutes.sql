WITH utc_rows AS (SELECT * FROM read_minute_bars)
SELECT * FROM ($regular_hours)
