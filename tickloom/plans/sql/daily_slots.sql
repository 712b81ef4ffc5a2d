SELECT basket_id, date, tic
FROM (SELECT DISTINCT basket_id, date FROM member_days)
JOIN (SELECT DISTINCT basket_id, tic FROM member_days) USING (basket_id)
