SELECT trade_id, run_id, date, tic, shares,
       CASE WHEN basket_id IS NULL THEN 'unknown_run'
            WHEN date::VARCHAR < start_date OR date::VARCHAR >= end_date THEN 'outside_range'
            WHEN listed IS NULL THEN 'not_member'
            WHEN shares IS NULL OR NOT isfinite(shares) THEN 'bad_shares'
            WHEN coalesce(close, 0) = 0 THEN 'no_price'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN close END AS price,
       0.001 * abs(shares) * price AS fee,
       -shares * price - fee AS cash_flow
FROM (SELECT DISTINCT * FROM executed_trades)
LEFT JOIN backtests USING (run_id)
LEFT JOIN (SELECT *, true AS listed FROM distinct_members) USING (basket_id, tic)
LEFT JOIN read_daily_bars USING (tic, date)
