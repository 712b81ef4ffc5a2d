WITH points AS (
    SELECT *, account_value / max(account_value) OVER curve - 1 AS drawdown
    FROM usable_points
    WINDOW curve AS (PARTITION BY ensemble_id, strategy ORDER BY step),
           ensemble AS (PARTITION BY ensemble_id)
    QUALIFY max(step) OVER ensemble >= 1 AND min(account_value) OVER ensemble > 0
), curves AS (
    SELECT ensemble_id, strategy, min(drawdown) AS drawdown,
           arg_max(account_value, step) / arg_min(account_value, step) - 1 AS ret
    FROM points
    GROUP BY ensemble_id, strategy
), compared AS (
    SELECT own.*, round(own.ret, 10) > round(base.ret, 10) AS beats_real,
           row_number() OVER (
               PARTITION BY own.ensemble_id ORDER BY round(own.ret, 10) DESC, own.strategy
           ) AS place
    FROM curves own
    LEFT JOIN curves base ON base.ensemble_id = own.ensemble_id AND base.strategy = 0
)
SELECT strategy, count(*) AS n_curves, avg(ret) AS mean_return, avg(drawdown) AS mean_drawdown,
       count(*) FILTER (place = 1) AS n_best, count(*) FILTER (beats_real) AS n_beats_real
FROM compared
GROUP BY strategy
