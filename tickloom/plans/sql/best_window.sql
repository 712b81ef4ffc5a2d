SELECT ensemble_id, step, sum(gain_2) AS total_2, sum(gain_5) AS total_5, sum(gain_7) AS total_7,
       CASE round(greatest(total_2, total_5, total_7), 6)
           WHEN round(total_2, 6) THEN 2 WHEN round(total_5, 6) THEN 5 ELSE 7 END AS switch_window
FROM trailing_rewards
WHERE step >= 10
GROUP BY ensemble_id, step
