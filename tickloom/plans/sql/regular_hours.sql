-- Fragment: the session rows of `utc_rows`, on New York time.
SELECT *
FROM (
    SELECT * REPLACE (timezone('America/New_York', timezone('UTC', timestamp)) AS timestamp)
    FROM utc_rows
)
WHERE timestamp::TIME BETWEEN '09:30' AND '16:00' AND timestamp = date_trunc('minute', timestamp)
