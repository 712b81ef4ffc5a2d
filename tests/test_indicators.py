"""Validate indicators and smoothing against pandas and check their invariants."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pytest import approx

from tests.builders import collect_column, make_df
from tests.compare import assert_same_rows
from tickloom.functions.series import SeriesSpec
from tickloom.operators.indicators import add_indicators
from tickloom.operators.smoothing import smooth_closes, stack_variants

SERIES = SeriesSpec(("tic",), "step")


def make_candles(spark, closes):
    rows = [("A", step, close, close, close) for step, close in enumerate(closes)]
    return make_df(
        spark, "tic string, step bigint, high double, low double, close double", rows
    )


def generate_random_walk(length):
    return pd.Series(
        100 * np.exp(np.random.default_rng(1).normal(0, 0.003, length).cumsum())
    )


def test_exponential_indicators_match_pandas_across_many_blocks(spark):
    closes = generate_random_walk(40_000)
    result = add_indicators(
        make_candles(spark, closes), SERIES, ["macd", "rsi_30", "rsi_2"]
    )
    result = result.orderBy("step").toPandas()
    fast_ema, slow_ema = (closes.ewm(span=span).mean() for span in (12, 26))
    assert_allclose(result.macd, fast_ema - slow_ema, atol=1e-10)
    change = closes.diff().fillna(0)
    for length in (30, 2):
        avg_gain, avg_abs_change = (
            x.ewm(alpha=1 / length).mean() for x in (change.clip(lower=0), change.abs())
        )
        assert_allclose(
            result[f"rsi_{length}"], 100 * avg_gain / avg_abs_change, atol=1e-9
        )


@pytest.mark.parametrize("length", [7, 14, 30, 33, 200])
def test_rolling_indicators_match_pandas_after_outlier(spark, length):
    closes = generate_random_walk(500)
    closes[40] = 1e15
    indicators = [f"close_{length}_sma", f"cci_{length}"]
    result = (
        add_indicators(make_candles(spark, closes), SERIES, indicators)
        .orderBy("step")
        .toPandas()
    )
    windows = closes.rolling(length, min_periods=1)
    mean = windows.apply(np.mean, raw=True)
    deviation = windows.apply(lambda x: np.abs(x - x.mean()).mean(), raw=True)
    assert_allclose(result[indicators[0]], mean, rtol=1e-13)
    assert_allclose(
        result[indicators[1]], (closes - mean) / (0.015 * deviation), atol=1e-8
    )


@pytest.mark.parametrize("beta", [2 / 7, 0.001, 0.999, 1.0])
def test_recursive_ema_matches_pandas(spark, beta):
    closes = generate_random_walk(4_000)
    smoothed = smooth_closes(make_candles(spark, closes), SERIES, beta=beta)
    expected = closes.ewm(alpha=beta, adjust=False).mean()
    assert_allclose(collect_column(smoothed, "close_ema", "step"), expected, rtol=1e-12)


def test_flat_prices_have_no_momentum_and_no_deviation(spark):
    first, *rest = (
        add_indicators(make_candles(spark, [10.1] * 70), SERIES)
        .orderBy("step")
        .collect()
    )
    assert (first.macd, first.boll_ub, first.close_60_sma) == (0, None, 10.1)
    assert {row.macd for row in rest} == {0}
    assert {(row.rsi_30, row.cci_30, row.dx_30) for row in rest} == {(None, None, None)}
    assert [row.boll_lb for row in rest] == approx([10.1] * 69)


def test_rsi_and_dx_are_exactly_100_for_rising_prices(spark):
    result = add_indicators(make_candles(spark, [1.1**n for n in range(80)]), SERIES)
    assert {(row.rsi_30, row.dx_30) for row in result.where("step > 0").collect()} == {
        (100, 100)
    }


def test_rolling_window_excludes_rows_with_null_prices(spark):
    result = add_indicators(
        make_candles(spark, [2.0, None, 4.0, 8.0]), SERIES, ["close_2_sma"]
    )
    assert collect_column(result, "close_2_sma", "step") == [2, None, 3, 6]


def test_null_prices_produce_null_indicators(spark):
    null_price_row = (
        add_indicators(make_candles(spark, [2.0, None, 4.0]), SERIES)
        .where("step = 1")
        .first()
    )
    assert set(null_price_row[2:]) == {None}


def test_indicators_have_no_lookahead_bias(spark):
    closes = generate_random_walk(90)
    full_result = add_indicators(make_candles(spark, closes), SERIES)
    assert_same_rows(
        full_result.where("step < 40"),
        add_indicators(make_candles(spark, closes[:40]), SERIES),
    )


@pytest.mark.parametrize("name", ["adx_30", "rsi_0", "rsi", "MACD"])
def test_rejects_unknown_indicator(spark, name):
    with pytest.raises(ValueError, match="unknown indicator"):
        add_indicators(make_candles(spark, [1.0]), SERIES, [name])


@pytest.mark.parametrize("last_close", [15.0, 1e6])
def test_lagged_variants_exclude_current_close(spark, last_close):
    smoothed = smooth_closes(
        make_candles(spark, [10.0, 12.0, 11.0, last_close]), SERIES, lagged=True
    )
    ema = [10, 10.571429, 10.693878]
    rolling_max = [10, 12, 12]
    rolling_mean = [10, 11, 11]
    rolling_min = [10, 10, 10]
    closes = collect_column(stack_variants(smoothed), "close", "variant", "step")
    assert closes == approx(ema + rolling_max + rolling_mean + rolling_min)


@pytest.mark.parametrize("settings", [{"window": 0}, {"beta": 0}, {"beta": 1.5}])
def test_rejects_invalid_smoothing_parameters(spark, settings):
    with pytest.raises(ValueError):
        smooth_closes(make_candles(spark, [1.0]), SERIES, **settings)


def test_shared_pass_matches_separate_passes_above_noise_floor(spark):
    closes = list(generate_random_walk(4_000))
    indicators = ["macd", "rsi_30", "dx_30", "rsi_500"]
    candles = make_candles(spark, closes + closes[-1:] * 8_000 + closes)
    shared_pass, separate_passes = (
        add_indicators(candles, SERIES, indicators, noise_floor)
        .orderBy("step")
        .toPandas()[indicators]
        for noise_floor in (1e-9, 0.0)
    )
    assert shared_pass[12_000:].notna().all(axis=None)
    assert_allclose(shared_pass, separate_passes.where(shared_pass.notna()), atol=1e-9)
