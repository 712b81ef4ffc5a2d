SELECT basket_id, timestamp, tic, vwap * volume AS vol_price,
       volume / nullif(trade_count, 0) AS tick_size, close * volume AS dollar_vol,
       close / nullif(open, 0) - 1 AS ret,
       (close - open) / nullif(high - low + 0.00001, 0) AS price_pressure
FROM synchronize_minutes
