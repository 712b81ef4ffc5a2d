SELECT basket_id, count(tic) AS n_rows, count(DISTINCT tic) AS n_tickers,
       count(DISTINCT date) AS n_steps, min(date) AS first_date, max(date) AS last_date,
       coalesce(sum(row_nulls), 0)::BIGINT AS n_nulls
FROM baskets
LEFT JOIN (
    SELECT *, len(cells) - list_count(cells) AS row_nulls
    FROM (SELECT *, list_value(unpack(COLUMNS(*)::VARCHAR)) AS cells FROM build_bar_dataset)
) USING (basket_id)
GROUP BY basket_id
