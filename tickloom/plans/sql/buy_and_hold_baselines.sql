WITH priced AS (
    SELECT * FROM member_days WHERE close > 0 AND date >= '2026-05-01' AND date < '2026-05-31'
), bought AS (
    SELECT basket_id, tic, close AS cost
    FROM priced
    QUALIFY date = min(date) OVER (PARTITION BY basket_id)
)
SELECT basket_id, date, count(*)::INT AS n_tickers, 1e6 * avg(close / cost) AS equal_weight,
       1e6 * sum(close) / sum(cost) AS price_weight
FROM (SELECT DISTINCT basket_id, date FROM priced)
JOIN bought USING (basket_id)
ASOF JOIN priced USING (basket_id, tic, date)
GROUP BY basket_id, date
