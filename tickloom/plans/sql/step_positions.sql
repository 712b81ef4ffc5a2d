SELECT s.run_id, s.date, tic, sum(shares) AS held, sum(cash_flow) AS net_cash
FROM run_steps s JOIN screened_trades t ON t.run_id = s.run_id AND t.date < s.date
WHERE status = 'ok'
GROUP BY ALL
