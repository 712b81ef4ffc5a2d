SELECT basket_id, split,
       row_number() OVER (PARTITION BY basket_id, split ORDER BY date) - 1 AS step,
       date, count(*)::INT AS n_tickers,
       flatten([
           [1e6], list(close ORDER BY tic), list(0e0), $indicator_slots,
           list(duration::DOUBLE ORDER BY tic), list(avg_tick_size ORDER BY tic),
           list(hhi ORDER BY tic), list(cs_vol ORDER BY tic), list(agg_imbalance ORDER BY tic),
           list(time_sin ORDER BY tic), list(time_cos ORDER BY tic),
           list(day_sin ORDER BY tic), list(day_cos ORDER BY tic)
       ]) AS state
FROM split_bars
GROUP BY basket_id, split, date
