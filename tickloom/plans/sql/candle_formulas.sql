-- Fragment: the tickers' bars of `cells`, an aligned panel with a `bar_id`.
SELECT basket_id, bar_id, tic, min(timestamp) AS start_time, max(timestamp) AS end_time,
       count(*) AS duration, arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timestamp) AS close, sum(volume) AS volume,
       sum(trade_count)::BIGINT AS trade_count,
       sum(vwap * volume) / nullif(sum(volume), 0) AS vwap,
       avg(volume / trade_count) FILTER (trade_count > 0) AS avg_tick_size
FROM cells
GROUP BY basket_id, bar_id, tic
