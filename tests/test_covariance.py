"""Validate turbulence and minimum-variance weights against dense linear algebra."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pytest import approx

from tests.builders import collect_column, make_df
from tests.compare import run_sql
from tickloom.config import TRAIN_PERIOD, Period
from tickloom.operators.min_variance import (
    compute_min_variance_weights,
    find_min_norm_point,
)
from tickloom.plans import backtests, daily


def compute_basket_returns(member_days):
    """Yield each basket ID and its returns, with one row per date and one column per ticker."""
    for basket_id, rows in member_days.groupby("basket_id"):
        closes = rows.pivot(index="date", columns="tic", values="close").sort_index()
        yield basket_id, closes / closes.shift().replace(0, np.nan) - 1


def expected_turbulence(member_days, lookback):
    rows = []
    for basket_id, returns in compute_basket_returns(member_days):
        for i, day in enumerate(returns.index):
            window = (
                returns.iloc[max(i - lookback, 0) : i + 1].dropna(axis=1).to_numpy()
            )
            score = 0.0
            if window.size:
                delta = window[-1] - window[:-1].mean(0)
                cov = np.atleast_2d(np.cov(window[:-1].T))
                score = delta @ np.linalg.pinv(cov, rcond=1e-8, hermitian=True) @ delta
            rows.append((basket_id, day, window.shape[1], score))
    return pd.DataFrame(rows, columns=["basket_id", "date", "n_tickers", "turbulence"])


def assert_turbulence(result, expected):
    result = result.orderBy("basket_id", "date").toPandas()
    assert expected.turbulence.max() > 0
    pd.testing.assert_frame_equal(
        result, expected, check_dtype=False, rtol=1e-8, atol=1e-8
    )


def assert_minimum_variance(result, member_days, period):
    results_by_basket = dict(list(result.toPandas().groupby("basket_id")))
    assert results_by_basket
    for basket_id, returns in compute_basket_returns(member_days):
        date_strings = returns.index.astype(str)
        returns = returns[
            (date_strings >= period.start) & (date_strings < period.end)
        ].dropna(axis=1)
        if len(returns) < 2 or returns.empty:
            continue
        rows = results_by_basket.pop(basket_id).set_index("tic").sort_index()
        assert list(rows.index) == list(returns.columns)
        cov = returns.cov().to_numpy()
        weights = rows.weight.to_numpy()
        variance = weights @ cov @ weights
        assert weights.min() >= 0 and weights.sum() == approx(1, abs=1e-12)
        assert set(rows.n_dates) == {len(returns)}
        assert_allclose(rows.ticker_variance, cov.diagonal(), atol=1e-15)
        assert_allclose(rows.portfolio_variance, variance, atol=1e-15)
        # Convex optimality condition: shifting weight to any ticker cannot lower the variance.
        assert (cov @ weights).min() >= variance * (1 - 1e-5) - 1e-12
    assert not results_by_basket


@pytest.fixture(scope="module")
def market(spark):
    """Build a large and a small basket with gaps, a zero close, and constant and duplicate series."""
    rng = np.random.default_rng(7)
    log_returns = rng.normal(0, 0.01, (45, 40)) + rng.normal(0, 0.02, (45, 1))
    closes = 50 * np.exp(log_returns.cumsum(axis=0))
    closes[:, 1], closes[:, 39], closes[20, 2] = closes[:, 0], 7.0, 0.0
    rows = [
        (f"T{tic:02d}", date(2026, 1, 1) + timedelta(day), close)
        for (day, tic), close in np.ndenumerate(closes)
        if tic % 9 != 3 or rng.random() > 0.05
    ]
    member_rows = [(1, f"T{tic:02d}") for tic in range(39)]
    member_rows += [(2, f"T{tic:02d}") for tic in (0, 1, 3, 39)]
    members = make_df(spark, "basket_id bigint, tic string", member_rows)
    prices = make_df(spark, "tic string, date date, close double", rows)
    return members, prices, members.join(prices, "tic").toPandas()


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_daily_turbulence(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = expected_turbulence(run_sql("member_days", data_dir).to_pandas(), 252)
    assert_turbulence(daily.daily_turbulence(spark, data_dir), expected)


def test_daily_panel_has_turbulence_only_for_observed_rows(spark, awkward_dir):
    observed = run_sql("member_days", awkward_dir).to_pandas()
    key = ["basket_id", "date", "tic"]
    expected = (
        observed.merge(expected_turbulence(observed, 252)).set_index(key).turbulence
    )
    actual = (
        daily.build_daily_dataset(spark, awkward_dir)
        .toPandas()
        .set_index(key)
        .turbulence
    )
    assert_allclose(actual, expected.reindex(actual.index, fill_value=0), atol=1e-8)


@pytest.mark.parametrize("end", ["2026-01-08", "2026-02-10"])
def test_min_variance_converges_with_few_candidates_per_pass(market, end):
    members, prices, member_days = market
    period = Period("2026-01-02", end)
    result = compute_min_variance_weights(
        members, prices, period, candidates_per_pass=3
    )
    assert_minimum_variance(result, member_days, period)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_min_variance_weights(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    member_days = run_sql("member_days", data_dir).to_pandas()
    assert_minimum_variance(
        backtests.min_variance_weights(spark, data_dir), member_days, TRAIN_PERIOD
    )


def test_finds_min_norm_point_in_degenerate_convex_hulls():
    rng = np.random.default_rng(3)
    for _ in range(300):
        shape = rng.integers(1, 120), rng.integers(1, 40)
        points = rng.normal(rng.choice([0, 0.3, 2]), 1, shape).round(rng.choice([0, 8]))
        points *= 10.0 ** rng.integers(-3, 1, (shape[0], 1))
        active_set, weights = find_min_norm_point(points)
        nearest = weights @ points[active_set]
        assert (
            len(set(active_set)) == len(active_set)
            and weights.min() >= 0
            and weights.sum() == approx(1)
        )
        assert (points @ nearest).min() >= nearest @ nearest * (1 - 1e-6) - 1e-12
