SELECT basket_id, timestamp, count(*) AS n_tickers, sum(value)::DOUBLE AS traded_value,
       CASE WHEN sum(value) > 0 THEN first(tic ORDER BY value DESC, tic) END AS top_tic
FROM (SELECT *, coalesce((vwap * volume)::DECIMAL(30, 4), 0) AS value FROM session_minutes)
GROUP BY basket_id, timestamp
