WITH accounts AS (
    SELECT run_id, date, sum(net_cash) AS net_cash, sum(held * close) AS marked
    FROM step_positions
    ASOF JOIN (SELECT * FROM read_daily_bars WHERE close > 0) USING (tic, date)
    GROUP BY ALL
), valued AS (
    SELECT run_id, step, date, 1e6 + coalesce(net_cash, 0) AS cash,
           coalesce(marked, 0) AS holdings_value, cash + holdings_value AS account_value
    FROM run_steps LEFT JOIN accounts USING (run_id, date)
)
SELECT *, 1e-4 * (account_value - lag(account_value) OVER (PARTITION BY run_id ORDER BY step))
           AS reward
FROM valued
