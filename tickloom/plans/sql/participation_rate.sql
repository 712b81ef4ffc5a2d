SELECT basket_id, timestamp, tic, bar_id, close * volume AS dollar_vol,
       dollar_vol / nullif(sum(dollar_vol) OVER (PARTITION BY basket_id, bar_id), 0)
           AS participation_rate
FROM bar_cells
