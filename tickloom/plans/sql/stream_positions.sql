SELECT run_id, tic, count(*) AS n_trades, sum(shares) AS held, sum(abs(shares)) AS traded_shares,
       max(date) AS last_date
FROM (SELECT DISTINCT * FROM executed_trades) JOIN backtests USING (run_id)
WHERE isfinite(shares) AND date::VARCHAR >= start_date AND date::VARCHAR < end_date
GROUP BY run_id, tic
