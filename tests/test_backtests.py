"""Test trade accounting and equity curve performance metrics."""

import math
import statistics
from datetime import date

import pandas as pd
from pytest import approx

from tests.builders import (
    DEFAULT_FETCHED_AT,
    NAN,
    make_df,
    write_landing_tables,
    collect_tuples,
)
from tickloom.jobs.backtests import read_ledger, report_backtests
from tickloom.operators import performance
from tickloom.operators.portfolio import RUN_STEPS, compute_ticker_pnl
from tickloom.plans.backtests import compute_min_variance_baselines
from tickloom.sources.tables import LandingZone


def make_equity_curve(spark, *values):
    rows = [(1, step, value) for step, value in enumerate(values)]
    return make_df(spark, "run_id bigint, step bigint, account_value double", rows)


def read_csv_folder(folder):
    return pd.concat(pd.read_csv(file) for file in sorted(folder.glob("part-*.csv")))


def test_return_drawdown_and_progress(spark):
    metrics = performance.with_curve_metrics(
        make_equity_curve(spark, 100, 110, 99, 121), RUN_STEPS
    )
    assert collect_tuples(metrics, "progress", "cum_return_pct", "drawdown_pct") == [
        approx(point)
        for point in [(0, 0, 0), (1 / 3, 10, 0), (2 / 3, -1, -10), (1, 21, 0)]
    ]
    summary = performance.run_summary(metrics, ["run_id"]).first()
    assert (summary.final_return_pct, summary.max_drawdown_pct) == approx((21, -10))


def test_statistics_use_given_frequency_and_risk_free_rate(spark):
    stats = performance.compute_performance_stats(
        make_equity_curve(spark, 100, 110, 99, 121), RUN_STEPS, 12, 0.06
    )
    returns = [0.1, -0.1, 121 / 99 - 1]
    sharpe = (
        math.sqrt(12) * (statistics.mean(returns) - 0.005) / statistics.stdev(returns)
    )
    assert collect_tuples(stats, "annual_return", "sharpe") == [
        approx((1.21**4 - 1, sharpe))
    ]


def test_undefined_statistics_are_null(spark):
    single_point, flat, insolvent = (
        performance.compute_performance_stats(
            make_equity_curve(spark, *values), RUN_STEPS
        ).first()
        for values in ([100], [100, 100, 100], [100, 0, -50])
    )
    assert (
        single_point.cumulative_return,
        single_point.annual_return,
        single_point.sharpe,
    ) == (0, None, None)
    assert (flat.annual_volatility, flat.sharpe) == (0, None)
    assert (insolvent.annual_return, insolvent.annual_volatility) == (None, None)
    assert insolvent.max_drawdown == -1.5


def test_recovery_to_exact_peak_ends_drawdown_episode(spark):
    episodes = performance.find_drawdown_episodes(
        make_equity_curve(spark, 10, 8, None, 8, 10, 0, 5), RUN_STEPS
    )
    columns = ("peak_step", "trough_step", "recovery_step", "n_points")
    assert collect_tuples(episodes, *columns) == [(0, 1, 4, 2), (4, 6, None, 1)]


def test_report_uses_pre_trade_account_value_at_each_step(spark, tmp_path):
    days = [date(2026, 5, day) for day in (4, 5, 6, 7)]
    closes = [100.0, 110.0, None, 90.0]
    trades = [
        (1, 1, days[0], "A", 10.0),
        (2, 1, days[2], "A", 5.0),
        (3, 1, days[3], "A", -10.0),
    ]
    data_dir = write_landing_tables(
        tmp_path / "data",
        backtests=[(1, 1, "trial", "2026-05-01", "2026-05-32", None)],
        basket_members=[(1, "A")],
        daily_bars=[
            ("A", day, 1.0, 1.0, 1.0, c, 1.0, DEFAULT_FETCHED_AT)
            for day, c in zip(days, closes)
        ],
        executed_trades=trades * 2,
    )
    landing = LandingZone(spark, data_dir)
    report = report_backtests(landing, str(tmp_path))

    curves = read_csv_folder(tmp_path / "equity_curves")
    assert list(curves.columns) == ["run_id", "date", "account_value"]
    assert list(curves.account_value) == approx(
        [1e6, 1e6 + 99, 1e6 + 99, 1e6 - 101], abs=1e-6
    )
    assert list(read_csv_folder(tmp_path / "rejected_trades").reason) == ["no_price"]
    assert collect_tuples(report, "exp_name", "n_steps", "final_value") == [
        ("trial", 4, 1e6 - 101)
    ]
    assert collect_tuples(compute_ticker_pnl(*read_ledger(landing)), "fees", "pnl") == [
        approx((1.9, -101.9))
    ]


def test_min_variance_baseline_holds_training_weights(spark, tmp_path):
    days = [
        date(2025, 12, 31),
        *(date(2026, month, day) for month in (1, 5) for day in (4, 5, 6)),
    ]
    # Training returns of B and C are equal and opposite to A's, so each pair is weighted 50/50.
    closes = {
        "A": [100, 110, 99, 108.9, 10, 12, NAN],
        "B": [100, 90, 99, 89.1, 20, 20, 30],
        "C": [100, 90, 99, 89.1, None, 50, 60],
    }
    bars = [
        (tic, day, None, None, None, close, 1.0, DEFAULT_FETCHED_AT)
        for tic, series in closes.items()
        for day, close in zip(days, series, strict=True)
    ]
    members = [(1, "A"), (1, "B"), (1, "B"), (2, "A"), (2, "C"), (3, "UNKNOWN")]
    data_dir = write_landing_tables(
        tmp_path, daily_bars=bars + bars[:9], basket_members=members
    )
    curves = collect_tuples(
        compute_min_variance_baselines(spark, data_dir),
        "basket_id",
        "date",
        "account_value",
    )
    assert [point[:2] for point in curves] == [
        (basket_id, day) for basket_id in (1, 2) for day in days[-3:]
    ]
    assert [point[2] / 1e6 for point in curves] == approx([1, 1.1, 1.35, 1, 1.1, 1.1])
