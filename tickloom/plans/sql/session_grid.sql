SELECT basket_id, date + to_minutes(unnest(range(570, 961))) AS timestamp
FROM (SELECT DISTINCT basket_id, timestamp::DATE AS date FROM session_minutes)
