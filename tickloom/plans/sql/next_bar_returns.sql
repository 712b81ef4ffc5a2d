SELECT *, lead(date) OVER series AS next_date,
       CASE WHEN close > 0 AND lead(close) OVER series > 0
            THEN lead(close) OVER series / close - 1 END AS target
FROM build_bar_dataset
WINDOW series AS (PARTITION BY basket_id, tic ORDER BY bar_id)
