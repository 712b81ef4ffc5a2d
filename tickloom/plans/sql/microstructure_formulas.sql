-- Fragment: the pooled statistics of each bar of `cells`.
SELECT basket_id, bar_id, coalesce(sum(share * share), 0) AS hhi,
       stddev_samp(close / nullif(open, 0) - 1) AS cs_vol,
       coalesce(sum((close - open) / nullif(high - low + 0.00001, 0) * share), 0) AS agg_imbalance
FROM (
    SELECT *, close * volume / nullif(sum(close * volume) OVER bar, 0) AS share
    FROM cells
    WINDOW bar AS (PARTITION BY basket_id, bar_id)
)
GROUP BY basket_id, bar_id
