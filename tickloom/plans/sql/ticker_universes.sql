SELECT *, count(*) OVER (PARTITION BY universe_key) AS n_sharing
FROM (
    SELECT basket_id, left(md5(string_agg(symbol, ',' ORDER BY symbol)), 8) AS universe_key,
           count(*) AS n_listed, list(DISTINCT symbol ORDER BY symbol) AS tickers
    FROM basket_members
    GROUP BY basket_id
)
