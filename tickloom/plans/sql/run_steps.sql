SELECT run_id, basket_id, date, row_number() OVER (PARTITION BY run_id ORDER BY date) - 1 AS step
FROM backtests JOIN (SELECT DISTINCT basket_id, date FROM member_days) USING (basket_id)
WHERE date::VARCHAR >= start_date AND date::VARCHAR < end_date
