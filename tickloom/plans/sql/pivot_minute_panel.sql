SELECT basket_id, timestamp, list(tic ORDER BY tic) AS tickers,
       list(open ORDER BY tic) AS open, list(high ORDER BY tic) AS high,
       list(low ORDER BY tic) AS low, list(close ORDER BY tic) AS close,
       list(volume ORDER BY tic) AS volume, list(trade_count ORDER BY tic) AS trade_count,
       list(vwap ORDER BY tic) AS vwap
FROM (SELECT DISTINCT basket_id, timestamp FROM session_minutes)
JOIN (SELECT DISTINCT basket_id, tic FROM session_minutes) USING (basket_id)
LEFT JOIN session_minutes USING (basket_id, timestamp, tic)
GROUP BY basket_id, timestamp
