WITH cells AS (
    SELECT basket_id, feature, value, target, value + target IS NOT NULL AS paired
    FROM (SELECT * REPLACE (duration::DOUBLE AS duration) FROM next_bar_returns)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        macd, boll_ub, boll_lb, rsi_30, cci_30, dx_30, close_30_sma, close_60_sma, duration,
        avg_tick_size, hhi, cs_vol, agg_imbalance, time_sin, time_cos, day_sin, day_cos
    ))
)
SELECT basket_id, feature, count(*) FILTER (paired) AS n_pairs,
       CASE WHEN n_pairs >= 3
                 AND stddev_samp(value) FILTER (paired) >= 1e-6
                 AND stddev_samp(target) FILTER (paired) >= 1e-6
            THEN corr(value, target) END AS correlation
FROM cells
GROUP BY basket_id, feature
