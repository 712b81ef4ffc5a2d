SELECT *, chunk_start AS scope
FROM session_minutes JOIN month_chunks USING (basket_id)
WHERE timestamp::DATE >= chunk_start AND timestamp::DATE < chunk_end
