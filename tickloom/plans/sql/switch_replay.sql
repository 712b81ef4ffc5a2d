-- Fragment: the state after every usable step, under each of `rules (alpha, windows)`.
WITH RECURSIVE steps AS (
    SELECT ensemble_id, step, list(strategy ORDER BY strategy) AS strategies,
           list(account_value ORDER BY strategy) AS wealth, list(gain_5 ORDER BY strategy) AS gains
    FROM trailing_rewards
    GROUP BY ensemble_id, step
), choices AS (
    SELECT ensemble_id, step, windows, unnest(windows) AS w
    FROM (SELECT *, unnest((SELECT list(DISTINCT windows) FROM rules)) AS windows FROM steps)
), totals AS (
    SELECT c.ensemble_id, c.step, windows, w, sum(now.account_value - old.account_value) AS total
    FROM choices c
    JOIN usable_points now ON now.ensemble_id = c.ensemble_id AND now.step = c.step
    LEFT JOIN usable_points old
        ON old.ensemble_id = c.ensemble_id AND old.strategy = now.strategy AND old.step = c.step - w
    GROUP BY ALL
), signals AS MATERIALIZED (
    SELECT *
    FROM steps
    JOIN (
        SELECT ensemble_id, step, windows,
               first(w ORDER BY round(total, 6) DESC, list_position(windows, w)) AS next_window
        FROM totals
        GROUP BY ALL
    ) USING (ensemble_id, step)
), replay AS (
    SELECT ensemble_id, alpha, windows, step, false AS rebalance, false AS switched, 0 AS strategy,
           windows[1] AS switch_window, [0e0 FOR value IN wealth] AS anchors
    FROM signals JOIN rules USING (windows)
    WHERE step = 0
    UNION ALL
    SELECT ensemble_id, alpha, windows, step, due, due AND leader <> strategy,
           if(due, leader, strategy), if(due, next_window, switch_window),
           if(due AND leader <> strategy, wealth, anchors)
    FROM (
        SELECT *, strategies[list_position(scores, list_max(scores))] AS leader
        FROM (
            SELECT s.*, alpha, strategy, switch_window, anchors,
                   s.step >= 10 AND s.step % switch_window = 0 AS due,
                   [round(alpha * gains[k] / 5 + (1 - alpha) * (wealth[k] - anchors[k]), 6)
                    FOR k IN range(1, len(wealth) + 1)] AS scores
            FROM replay r
            JOIN signals s
                ON s.ensemble_id = r.ensemble_id AND s.windows = r.windows AND s.step = r.step + 1
        )
    )
)
SELECT * FROM replay
