WITH runs AS (
    SELECT run_id, basket_id, min(date) AS first_date, max(date) AS date,
           arg_max(account_value, step) / arg_min(account_value, step) - 1 AS run_return
    FROM portfolio_value JOIN backtests USING (run_id)
    GROUP BY run_id, basket_id
), closes AS (
    SELECT tic, date, close FROM read_daily_bars WHERE close > 0
), passive AS (
    SELECT run_id, count(*) AS n_tickers, avg(close / cost - 1) AS basket_return
    FROM runs
    JOIN distinct_members USING (basket_id)
    JOIN (SELECT tic, date AS first_date, close AS cost FROM closes) USING (tic, first_date)
    ASOF JOIN closes USING (tic, date)
    GROUP BY run_id
)
SELECT run_id, coalesce(n_tickers, 0) AS n_tickers, run_return, basket_return,
       run_return - basket_return AS excess_return
FROM runs LEFT JOIN passive USING (run_id)
