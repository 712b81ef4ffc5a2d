WITH dates AS (
    SELECT ensemble_id, step, min(date) AS date FROM candidate_curves GROUP BY ALL
), steps AS (
    SELECT ensemble_id, step, date, strategy FROM switch_schedule JOIN dates USING (ensemble_id, step)
), closes AS (
    SELECT tic, date, close FROM read_daily_bars WHERE close > 0
), booked AS (
    SELECT DISTINCT ensemble_id, step AS filled_at, tic, shares,
           shares * close + 1e-3 * abs(shares) * close AS cost
    FROM ensemble_trades JOIN steps USING (ensemble_id, step) JOIN closes USING (tic, date)
    WHERE isfinite(shares)
), in_force AS (
    SELECT * FROM steps JOIN booked USING (ensemble_id) WHERE filled_at < step
), accounts AS (
    SELECT ensemble_id, step, sum(cost) AS spent, sum(shares * close) AS marked
    FROM in_force ASOF LEFT JOIN closes USING (tic, date)
    GROUP BY ALL
), rivals AS (
    SELECT ensemble_id, step, first(strategy ORDER BY account_value DESC, strategy) AS best_strategy,
           max(account_value) AS best_value, avg(account_value) AS mean_value
    FROM usable_points
    GROUP BY ALL
)
SELECT ensemble_id, step, date, strategy, 1e6 - coalesce(spent, 0) AS cash,
       coalesce(marked, 0) AS holdings_value, cash + holdings_value AS account_value,
       best_strategy, best_value, mean_value, account_value - best_value AS excess_value
FROM steps JOIN rivals USING (ensemble_id, step) LEFT JOIN accounts USING (ensemble_id, step)
