"""Test value bar assignment and aggregation."""

import math
from datetime import datetime, time, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests.builders import collect_column, make_df, collect_tuples
from tickloom.config import TradingSession
from tickloom.functions.numeric import MONEY_TYPE
from tickloom.operators.align import build_minute_runs
from tickloom.operators.bar_cuts import assign_bar_ids, cut_bars
from tickloom.operators.bars import (
    OHLC_COLUMNS,
    MICROSTRUCTURE_COLUMNS,
    bar_dataset,
    with_time_embeddings,
)
from tickloom.operators.resetting_bars import build_resetting_value_bars
from tickloom.workspace import checkpoint_dataframe

SESSION_OPEN = datetime(2026, 1, 5, 9, 30)
FOUR_MINUTE_SESSION = TradingSession(close=time(9, 33))
MINUTE_SCHEMA = """basket_id bigint, timestamp timestamp_ntz, tic string, open double, high double,
    low double, close double, volume double, trade_count bigint, vwap double"""
TARGET_SCHEMA = "basket_id bigint, bars_per_day int"


@pytest.fixture(scope="module")
def panel(spark):
    """Build a two-ticker, four-minute panel with total traded values of 100, 320, 420 and 110."""
    candles = [
        (0, "A", 10, 11, 10, 11, 10, 2, 10),
        (1, "A", 11, 12, 10, 10, 10, 5, 11),
        (1, "B", 20, 22, 20, 22, 10, 1, 21),
        (2, "B", 22, 22, 20, 20, 20, 4, 21),
        (3, "A", 10, 12, 10, 12, 10, 2, 11),
    ]
    rows = [
        (1, SESSION_OPEN + timedelta(minutes=minute), *rest)
        for minute, *rest in candles
    ]
    return checkpoint_dataframe(
        build_minute_runs(
            make_df(spark, MINUTE_SCHEMA, rows), session=FOUR_MINUTE_SESSION
        )
    )


def make_minute_values(spark, values, threshold):
    schema = f"basket_id bigint, timestamp timestamp_ntz, traded_value {MONEY_TYPE}, threshold bigint"
    rows = [
        (1, SESSION_OPEN + timedelta(minutes=minute), Decimal(str(value)), threshold)
        for minute, value in enumerate(values)
    ]
    return make_df(spark, schema, rows[::-1])


def test_assigns_bars_when_total_value_exceeds_int64(spark):
    trades = [
        (1, SESSION_OPEN + timedelta(minutes=n), "A", 1, 1, 1, 1, 5e9, 1, 1e9)
        for n in (0, 1)
    ]
    minutes = cut_bars(
        make_df(spark, MINUTE_SCHEMA, trades),
        make_df(spark, TARGET_SCHEMA, [(1, 4)]),
        FOUR_MINUTE_SESSION,
    )
    assert collect_tuples(minutes, "bar_id", "threshold") == [
        (n, 10**19 // 4) for n in (2, 4, 4, 4)
    ]


def test_threshold_is_mean_daily_value_divided_by_bars_per_day(spark, panel):
    minutes = cut_bars(
        panel, make_df(spark, TARGET_SCHEMA, [(1, 2)]), FOUR_MINUTE_SESSION
    )
    assert collect_tuples(minutes, "running_value", "threshold", "bar_id") == [
        (100, 475, 0),
        (420, 475, 0),
        (840, 475, 1),
        (950, 475, 2),
    ]


def test_threshold_below_one_returns_no_bars(spark, panel):
    assert cut_bars(
        panel, make_df(spark, TARGET_SCHEMA, [(1, 951)]), FOUR_MINUTE_SESSION
    ).isEmpty()


def test_bar_dataset_matches_hand_computed_values(spark, panel):
    dataset = bar_dataset(
        panel, make_df(spark, TARGET_SCHEMA, [(1, 2)]), session=FOUR_MINUTE_SESSION
    )
    columns = (
        "duration",
        *OHLC_COLUMNS,
        "volume",
        "avg_tick_size",
        "vwap",
        *MICROSTRUCTURE_COLUMNS,
    )
    expected = [
        (2, 10, 12, 10, 10, 20, 3.5, 10.5, 0.381287, 0.095455, 0.651158),
        (2, 20, 22, 20, 22, 10, 10, 21, 0.381287, 0.095455, 0.651158),
        (1, 11, 12, 10, 10, 0, 3.5, 10.5, 1, 0, -0.999995),
        (1, 22, 22, 20, 20, 20, 5, 21, 1, 0, -0.999995),
        (1, 10, 12, 10, 12, 10, 5, 11, 1, 0.205704, 0.999995),
        (1, 22, 22, 20, 20, 0, 5, 21, 1, 0.205704, 0.999995),
    ]
    rows = dataset.orderBy("bar_id", "tic").collect()
    assert [tuple(row[name] for name in columns) for row in rows] == [
        approx(row, abs=1e-6) for row in expected
    ]
    assert rows[0].date == "2026-01-05 09:31:00"
    # Highs and lows are constant, so DX is the only column with no non-null value to fill from.
    assert {name for row in rows for name in dataset.columns if row[name] is None} == {
        "dx_30"
    }


def test_exact_threshold_multiple_starts_new_bar_and_spike_skips_ids(spark):
    minutes = assign_bar_ids(
        make_minute_values(spark, [25, 4.9999, 0.0001, 0, 31], threshold=10)
    )
    assert collect_column(minutes, "bar_id", "timestamp") == [2, 2, 3, 3, 6]


def test_cumulative_sums_avoid_floating_point_error(spark):
    minutes = assign_bar_ids(make_minute_values(spark, [0.1] * 10, threshold=1))
    assert collect_column(minutes, "bar_id", "timestamp") == [0] * 9 + [1]


def test_resetting_bars_do_not_carry_over_excess_value_across_batches(
    spark, tiny_batches
):
    bars = build_resetting_value_bars(
        make_minute_values(spark, [25, 4, 0, 5, 1, 0, 9, 3, 0], threshold=10)
    )
    assert collect_tuples(bars, "bar_no", "duration", "traded_value", "complete") == [
        (0, 1, 25, True),
        (1, 4, 10, True),
        (2, 3, 12, True),
        (3, 1, 0, False),
    ]


def test_intraday_embedding_drifts_one_minute_per_day(spark):
    rows = [
        (1, 0, datetime(2026, 1, 5, 16), 391),
        (1, 7, datetime(2026, 1, 6, 16), 391),
    ]
    schema = "basket_id bigint, bar_id bigint, end_time timestamp_ntz, duration bigint"
    bars = with_time_embeddings(make_df(spark, schema, rows))
    assert collect_tuples(bars, "step", "time_sin", "day_cos") == [
        approx((0, math.sin(math.tau / 390), 1)),
        approx((1, math.sin(2 * math.tau / 390), math.cos(math.tau / 5))),
    ]


def test_bar_ids_use_integer_division_and_stay_exact_beyond_int64(spark, capsys):
    values = ["8999999999999999999.9999", "0.0001", "999999999999999999.9999", "0.0001"]
    minutes = assign_bar_ids(make_minute_values(spark, values, threshold=10**18))
    assert collect_column(minutes, "bar_id", "timestamp") == [8, 9, 9, 10]
    minutes.explain()
    assert "as bigint) div" in capsys.readouterr().out
