WITH totals AS (
    SELECT run_id, tic, count(*) AS n_trades, sum(abs(shares) * price) AS turnover,
           sum(fee) AS fees, sum(shares) AS final_shares, sum(cash_flow) AS net_cash
    FROM screened_trades
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT run_id, tic, n_trades, turnover, fees, final_shares, net_cash + final_shares * close AS pnl
FROM totals
JOIN (SELECT run_id, max(date) AS date FROM run_steps GROUP BY run_id) USING (run_id)
ASOF JOIN (SELECT * FROM read_daily_bars WHERE close > 0) USING (tic, date)
