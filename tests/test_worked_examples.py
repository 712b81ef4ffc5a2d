"""Check queries on a small synthetic dataset against values computed by hand or with pandas."""

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.builders import (
    DEFAULT_FETCHED_AT,
    NAN,
    make_basket,
    write_landing_tables,
    make_minute_bar,
)
from tickloom.config import BAR_FEATURES, INDICATORS
from tickloom.plans.catalog import discover_queries

DAYS = [date(2026, 5, day) for day in (1, 4, 5, 6)]
CLOSES = {"A": [10.0, 12.0, 9.0, 15.0], "B": [40.0, 44.0, None, 24.0]}
MARKET = pd.Series([100.0, 102.0, 101.0, 105.0])
# On day one, run 1 buys 1,000 A and run 2 buys 1,000 B, each with a 0.1% fee. Run 3 never trades.
ACCOUNTS = pd.DataFrame(
    {
        1: [1e6, 1_001_990, 998_990, 1_004_990],
        2: [1e6, 1_003_960, 1_003_960, 983_960],
        3: 1e6,
    }
)
# Strategy 0 outperforms early and then declines, while strategy 1 dips and then rises.
STRATEGY_VALUES = pd.DataFrame(
    {
        0: [130.0 - 3 * abs(n - 10) for n in range(21)],
        1: [92.0 + 2 * abs(n - 4) for n in range(21)],
    }
)
TRADES = pd.DataFrame(
    [
        ("A", "2026-05-01 09:45", 10.0, 100.0),
        ("B", "2026-05-01 10:30", 40.0, 50.0),
        ("A", "2026-05-01 12:00", 11.0, 300.0),
        ("A", "2026-05-01 15:00", 10.5, 200.0),
        ("B", "2026-05-04 09:30", 44.0, 100.0),
        ("A", "2026-05-04 11:15", 12.0, 100.0),
        ("B", "2026-05-04 11:15", 42.0, 10.0),
        ("A", "2026-05-04 14:00", 11.5, 500.0),
    ],
    columns=["tic", "time", "price", "volume"],
)
LOG_HEADER = "time/total_timesteps,train/reward_mean,train/value_loss\n"
FILES = {
    "p/a/results/results.csv": "date,account_value\nx,100\nx,120\nx,-1\nx,90,ragged\nx,108\n",
    "p/a/results/ppo/progress.csv": f"{LOG_HEADER}10,5,\n10,1,4\n20,3,2\n",
    "p/b/results/ppo/progress.csv": f"{LOG_HEADER}10,2,\n",
    "p/c/results/ppo/progress.csv": f"{LOG_HEADER}10,9,\n",
    "p/d/results/ppo/progress.csv": LOG_HEADER,
    "p/e/results/results.csv": "date,value\nx,1\n",
    "p/f/results/results.csv": "\n",
    "p/g/results.csv": "date,account_value\nx,1\n",
}
ANNUALIZATION_FACTOR = math.sqrt(252)


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory):
    minute_bars = [
        make_minute_bar(*trade[:3], volume=trade.volume)
        for trade in TRADES.itertuples(False)
    ]
    refetched_at = datetime(2026, 6, 1)
    hyperparameters = {1: {"n_steps": 8}, 2: {"n_steps": 8}, 3: None}
    return write_landing_tables(
        tmp_path_factory.mktemp("desk"),
        baskets=[make_basket(1, bars_per_day=3)],
        basket_members=[(1, "A"), (1, "B")],
        minute_bars=[
            *minute_bars,
            minute_bars[0],
            (*minute_bars[0][:-1], refetched_at),
            make_minute_bar("A", "2026-05-01 12:00", 99.0, fetched_at=refetched_at),
        ],
        daily_bars=[
            (tic, day, close, close, close, close, 1200.0, DEFAULT_FETCHED_AT)
            for tic, closes in CLOSES.items()
            for day, close in zip(DAYS, closes)
            if close
        ],
        index_quotes=[("market", day, level) for day, level in zip(DAYS, MARKET)],
        backtests=[
            (run_id, 1, "e", "2026-05", "2026-06", hyperparameters[run_id])
            for run_id in ACCOUNTS
        ],
        executed_trades=[(1, 1, DAYS[0], "A", 1000.0), (2, 2, DAYS[0], "B", 1000.0)],
        candidate_curves=[
            (1, strategy, step, DAYS[min(step, 3)], value)
            for (step, strategy), value in STRATEGY_VALUES.stack().items()
        ],
        ensemble_trades=[(1, 0, "B", 1000.0), (1, 2, "B", -5.0), (1, 99, "B", 1.0)],
        ensemble_holdings=[
            (1, step, "B", shares)
            for step, shares in enumerate([0.0, 1e3, NAN, 1e3, 1e3])
        ],
        run_files=[
            (path, content, DEFAULT_FETCHED_AT) for path, content in FILES.items()
        ],
    )


@pytest.fixture(scope="module")
def outcomes(spark, start_all, desk):
    return start_all(
        lambda name: discover_queries()[name](spark, desk).toArrow().to_pandas()
    )


@pytest.fixture
def result(outcomes, case):
    """Return a function that indexes and sorts the query result by the given columns."""
    return (
        lambda *index_cols: outcomes[case]
        .result()
        .set_index(list(index_cols))
        .sort_index()
    )


def query(name):
    return pytest.mark.parametrize("case", [name])


def compute_curve_metrics(curve):
    returns = curve.pct_change()
    total_return = curve.iloc[-1] / curve.iloc[0] - 1
    annual_return = (1 + total_return) ** (252 / returns.count()) - 1
    sharpe = ANNUALIZATION_FACTOR * returns.mean() / returns.std()
    max_drawdown = (curve / curve.cummax() - 1).min()
    return [
        len(curve),
        curve.iloc[-1],
        total_return,
        annual_return,
        ANNUALIZATION_FACTOR * returns.std(),
        sharpe,
        max_drawdown,
    ]


def simulate_switching(alpha, windows):
    """Return the active strategy after each step and the number of rebalances."""
    strategy = 0
    window = windows[0]
    anchors = 0
    selections = []
    n_rebalances = 0
    for step, values in STRATEGY_VALUES.iterrows():
        if step >= 10 and step % window == 0:
            momentum = (values - STRATEGY_VALUES.loc[step - 5]) / 5
            best_strategy = (
                alpha * momentum + (1 - alpha) * (values - anchors)
            ).idxmax()
            strategy, anchors = best_strategy, (
                anchors if best_strategy == strategy else values
            )
            window = windows[
                np.argmax(
                    [sum(values - STRATEGY_VALUES.loc[step - w]) for w in windows]
                )
            ]
            n_rebalances += 1
        selections.append(strategy)
    return pd.Series(selections), n_rebalances


def compute_cumulative_gains(selections):
    return (
        STRATEGY_VALUES.diff()
        .fillna(0)
        .to_numpy()[STRATEGY_VALUES.index, selections.shift(fill_value=0)]
        .cumsum()
    )


def build_expected_grid(bars_per_day):
    """Return prices and traded values by minute and ticker, the threshold, and per-minute bar IDs."""
    sessions = [
        pd.date_range(f"{day} 09:30", periods=391, freq="min") for day in DAYS[:2]
    ]
    wide_df = TRADES.assign(time=pd.to_datetime(TRADES.time)).pivot(
        index="time", columns="tic"
    )
    wide_df = wide_df.reindex(sessions[0].append(sessions[1]))
    traded_values = (wide_df.price * wide_df.volume).fillna(0)
    threshold = traded_values.to_numpy().sum() // (2 * bars_per_day)
    return (
        wide_df.price.ffill().bfill(),
        traded_values,
        threshold,
        traded_values.sum(axis=1).cumsum() // threshold,
    )


def shape(returns):
    z_scores = (returns - returns.mean()) / returns.std(ddof=0)
    return [(z_scores**3).mean(), (z_scores**4).mean() - 3]


@query("backtest_risk_profile")
def test_risk_statistics(result):
    returns, (*_, annual_return, _, _, max_drawdown) = ACCOUNTS[
        1
    ].pct_change().dropna(), compute_curve_metrics(ACCOUNTS[1])
    loss = -returns.min()
    assert list(result("run_id").loc[1]) == approx(
        [
            3,
            ANNUALIZATION_FACTOR * returns.mean() / math.sqrt(loss**2 / 3),
            (returns.sum() + loss) / loss,
            np.corrcoef(np.log(ACCOUNTS[1]), range(4))[0, 1] ** 2,
            *shape(returns),
            abs(returns.quantile(0.95) / returns.quantile(0.05)),
            returns.mean() - 2 * returns.std(),
            annual_return / -max_drawdown,
        ]
    )


@query("backtest_versus_basket")
def test_basket_return_is_mean_of_member_returns(result):
    assert list(result("run_id").loc[2]) == approx([2, -0.01604, 0.05, -0.06604])


@query("benchmark_comparison")
def test_beta_and_tracking_error(result):
    run_returns = ACCOUNTS[1].pct_change()
    market_returns = MARKET.pct_change()
    assert list(result("run_id").loc[1]) == approx(
        [
            4,
            0.00499,
            0.05,
            -0.04501,
            run_returns.cov(market_returns) / market_returns.var(),
            ANNUALIZATION_FACTOR * (run_returns - market_returns).std(),
        ]
    )


@query("backtest_leaderboard")
def test_run_without_trades_has_no_sharpe_rank_and_best_drawdown_rank(result):
    ranks = result("run_id").loc[:, "n_runs":].fillna(0)
    assert ranks.to_numpy().tolist() == [[3, 1, 1, 2], [3, 3, 2, 3], [3, 2, 0, 1]]


@query("hyperparameter_summary")
def test_runs_are_grouped_by_hyperparameters(result):
    mean_sharpe = (
        compute_curve_metrics(ACCOUNTS[1])[5] + compute_curve_metrics(ACCOUNTS[2])[5]
    ) / 2
    assert list(result("n_steps").loc[8, "n_runs":]) == approx(
        [2, -0.005525, 0.02103 / math.sqrt(2), mean_sharpe, 983_960 / 1_003_960 - 1]
    )


@query("buy_and_hold_baselines")
def test_buy_and_hold_baselines_forward_fill_missing_close(result):
    assert list(result("date").equal_weight) == approx([1e6, 1.15e6, 1e6, 1.05e6])
    assert list(result("date").price_weight) == approx([1e6, 1.12e6, 1.06e6, 0.78e6])


@query("portfolio_states")
def test_portfolio_state_contains_cash_closes_shares_and_indicators(result):
    states = result("run_id", "step").state
    assert list(states[1, 1][:5]) == approx([989_990, 12, 44, 1000, 0])
    assert list(states[1, 1][7:9]) == approx(
        [11 + 2 * math.sqrt(2), 42 + 2 * math.sqrt(8)]
    )
    assert list(states[2, 2][:5]) == approx([959_960, 9, 0, 0, 1000])
    assert list(states[2, 2][19:]) == approx([31 / 3, 0])


@query("candidate_performance")
def test_candidate_performance_metrics(result):
    assert list(result("ensemble_id", "strategy").loc[1, 1]) == approx(
        compute_curve_metrics(STRATEGY_VALUES[1])
    )


@query("variant_scoreboard")
def test_recovering_variant_outperforms_real_price_baseline(result):
    assert result("strategy").to_numpy() == approx(
        np.array([[1, 0, -3 / 13, 0, 0], [1, 0.24, -0.08, 1, 1]])
    )


@query("switching_advantage")
def test_switching_advantage_is_gain_over_candidate_mean(result):
    followed_gain = compute_cumulative_gains(simulate_switching(0.3, (2, 5, 7))[0])
    mean_gain = STRATEGY_VALUES.mean(axis=1) - 100
    assert list(result("step").advantage) == approx(list(followed_gain - mean_gain))


@query("switch_parameter_sweep")
def test_parameter_sweep_matches_reference_simulation(result):
    sweep_df = result("alpha", "windows").drop(columns="ensemble_id")
    assert len(sweep_df) == 15 and sweep_df.followed_gain.nunique() > 1
    for (alpha, windows), actual in sweep_df.iterrows():
        selections, n_rebalances = simulate_switching(
            alpha, [int(window) for window in windows.split(",")]
        )
        expected = [
            n_rebalances,
            selections.diff().abs().sum(),
            selections.iloc[-1],
            compute_cumulative_gains(selections)[-1],
        ]
        assert list(actual) == approx(expected)


@query("switched_equity_curves")
def test_equity_curve_ignores_fills_without_matching_step_or_price(result):
    curve = result("step")
    assert list(curve.account_value[:5]) == approx([*ACCOUNTS[2], 983_960])
    assert list(curve.loc[20, "best_strategy":]) == approx([1, 124, 112, 983_836])


@query("reconcile_ensemble_positions")
def test_fill_missing_from_holdings_causes_one_reconciliation_break(result):
    assert (
        " ".join(result("step").status) == "ok ok unrecorded break carried unrecorded"
    )


@query("market_wide_bars")
def test_market_bar_threshold_is_one_twentieth_of_total_traded_value(result):
    traded_values = TRADES.price * TRADES.volume
    bar_ids = traded_values.groupby(TRADES.time).sum().cumsum() // (
        traded_values.sum() // 20
    )
    expected = traded_values.groupby([TRADES.time.map(bar_ids), TRADES.tic]).sum()
    assert result("bar_id", "tic").traded_value.to_dict() == expected.to_dict()


@query("bars_per_day_sweep")
def test_bar_statistics_per_frequency(result):
    for bars_per_day in (1, 5, 10, 30, 78):
        *_, threshold, bar_ids = build_expected_grid(bars_per_day)
        durations = bar_ids.value_counts()
        days_by_bar = pd.Series(bar_ids.index.day).groupby(bar_ids.to_numpy())
        assert list(result("basket_id", "bars_per_day").loc[1, bars_per_day]) == [
            threshold,
            len(durations),
            bar_ids.max() + 1 - len(durations),
            sum(days_by_bar.nunique() > 1),
            durations.median(),
            durations.max(),
        ]


@query("participation_rate")
def test_participation_rate_is_fraction_of_bar_traded_value(result):
    _, traded_values, _, bar_ids = build_expected_grid(3)
    expected_rates = traded_values.div(
        traded_values.sum(axis=1).groupby(bar_ids).transform("sum"), axis=0
    )
    assert list(result("timestamp", "tic").participation_rate) == approx(
        list(expected_rates.stack())
    )


@query("value_versus_clock_returns")
def test_return_moments_for_value_and_clock_sampling(result):
    prices, *_, bar_ids = build_expected_grid(3)
    clock_indices = [
        391 * day + minute for day in (0, 1) for minute in range(39, 391, 39)
    ]
    sampled_closes = {
        "value": prices.A.groupby(bar_ids).last(),
        "clock": prices.A.iloc[clock_indices],
    }
    for sampling, closes in sampled_closes.items():
        returns = np.log(closes).diff().dropna()
        actual = result("basket_id", "tic", "sampling").loc[1, "A", sampling]
        assert list(actual) == approx([len(returns), returns.std(), *shape(returns)])


@query("refetch_conflicts")
def test_duplicates_refetches_and_revisions_are_counted_separately(result):
    assert result("basket_id", "symbol").to_numpy().tolist() == [
        [8, 5, 1, 2, 1],
        [3, 3, 0, 0, 0],
    ]


@query("reconcile_minute_daily")
def test_reconciles_minute_aggregates_with_daily_bars(result):
    daily_row = result("basket_id", "tic", "date").loc[1, "A", DAYS[0]]
    assert list(daily_row.astype(float)) == approx(
        [3, 10, 11, 10, 10.5, 600, 1, 1.05, 0.5]
    )


@query("run_performance")
def test_run_performance_uses_only_positive_account_values(result):
    assert list(result("path").iloc[0]) == approx(
        compute_curve_metrics(pd.Series([100, 120, 90, 108]))
    )


@query("run_file_audit")
def test_audit_reports_status_for_every_file(result):
    audit_df = result("path")
    assert (
        " ".join(audit_df.status) == "ok ok ok ok no_rows missing_column empty ignored"
    )
    assert list(audit_df.loc["p/a/results/results.csv"]) == ["result", "ok", 5, 1]


@query("training_metric_bands")
def test_metric_bands_keep_last_row_for_duplicate_timestep(result):
    band = result("agent", "metric", "timesteps").loc["ppo", "train/reward_mean", 10]
    assert list(band) == approx([3, 4, math.sqrt(19), 2, 1, 9])


@query("training_versus_backtest")
def test_final_training_metrics_join_backtest_results_by_folder(result):
    final_metrics = result("folder").loc[:, "final_reward":]
    assert list(final_metrics.loc["p/a"]) == approx([3, 3, 8, 100 * (-1 / 120 - 1)])
    assert list(final_metrics.loc["p/b"]) == approx([2, NAN, NAN, NAN], nan_ok=True)
