SELECT basket_id, timestamp, sum(coalesce((vwap * volume)::DECIMAL(30, 4), 0)) AS value
FROM synchronize_minutes
GROUP BY ALL
