WITH slots AS (
    SELECT run_id, step, date, tic, coalesce(COLUMNS(* EXCLUDE (run_id, step, date, tic)), 0)
    FROM (
        SELECT *
        FROM run_steps
        JOIN portfolio_value USING (run_id, step, date)
        JOIN daily_slots USING (basket_id, date)
        LEFT JOIN read_daily_bars USING (date, tic)
        LEFT JOIN daily_indicator_values USING (date, tic)
        LEFT JOIN step_positions USING (run_id, date, tic)
    )
)
SELECT run_id, step, date, count(*)::INT AS n_tickers,
       flatten([[max(cash)], list(close ORDER BY tic), list(held ORDER BY tic), $indicator_slots])
           AS state
FROM slots
GROUP BY run_id, step, date
