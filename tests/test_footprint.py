"""Tests for disk usage, shuffles and cleanup in the dataset jobs. All prices are synthetic."""

import re
from datetime import date, datetime

import pandas as pd
import pytest

from tests.builders import (
    DEFAULT_FETCHED_AT,
    make_basket,
    make_df,
    write_landing_tables,
    make_minute_bar,
    collect_tuples,
)
from tests.compare import assert_same_rows
from tickloom import workspace
from tickloom.operators.align import build_minute_runs, with_session_open_rows
from tickloom.operators.chunks import CHUNK_KEY, select_chunk_minutes, filter_to_chunks
from tickloom.operators.observations import build_state_vectors
from tickloom.plans import bar_datasets, daily, minutes
from tickloom.sources.tables import LandingZone


@pytest.fixture
def landed(spark, tmp_path):
    closes = {5: 10.0, 6: 12.0, 7: 20.0}
    return write_landing_tables(
        tmp_path / "landed",
        baskets=[make_basket(1)],
        basket_members=[(1, "A")],
        minute_bars=[
            make_minute_bar("A", f"2026-01-0{day} 10:00", price)
            for day, price in closes.items()
        ],
        daily_bars=[
            (
                "A",
                date(2026, 1, day),
                price,
                price,
                price,
                price,
                1.0,
                DEFAULT_FETCHED_AT,
            )
            for day, price in closes.items()
        ],
        index_quotes=[("volatility", date(2026, 1, 5), 15.0)],
    )


@pytest.fixture
def scratch(spark, tmp_path, monkeypatch):
    workspace.shared_root(spark)
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "scratch"))
    return tmp_path / "scratch"


@pytest.fixture
def steps_with(configure, capsys):
    """Disable auto-broadcast and return a function that counts plan nodes by type and input column."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def count_plan_nodes(df, node_type, column_pattern):
        df.explain("formatted")
        inputs = re.findall(rf"\) {node_type}\nInput.*", capsys.readouterr().out)
        return sum(bool(re.search(rf"\b({column_pattern})#", line)) for line in inputs)

    return count_plan_nodes


def read_compressed(scratch, dataset):
    assert not list(scratch.glob(f"*/{dataset}/part-*.csv"))
    return pd.concat(
        map(pd.read_csv, sorted(scratch.glob(f"*/{dataset}/part-*.csv.gz")))
    )


def test_variants_are_compressed_and_leave_no_temp_tables(spark, landed, scratch):
    variants = daily.build_price_variants(spark, landed)
    written = read_compressed(scratch, "price_variants/variant=mean")
    assert (list(written.iloc[:, 0]), list(written.close)) == ([0, 1], [10, 11])
    assert not list(scratch.glob("tickloom-table-*"))
    assert variants.count() == 8


def test_dataset_validation_leaves_no_minute_data_on_disk(spark, landed, scratch):
    row_counts = dict(
        collect_tuples(
            daily.check_training_datasets(spark, landed), "dataset", "n_rows"
        )
    )
    assert row_counts.pop("bars") == len(read_compressed(scratch, "bar_dataset")) > 0
    assert row_counts == {"real": 3, "min": 2, "max": 2, "mean": 2, "ema": 2}
    tables = map(pd.read_parquet, scratch.rglob("part-*.parquet"))
    assert not any("timestamp" in table for table in tables)


def test_observation_values_are_shuffled_once(spark, steps_with):
    rows = [(1, "a", "A", 1.0, 2.0), (1, "a", "B", 3.0, 4.0), (1, "b", "B", 5.0, 6.0)]
    panel = make_df(
        spark, "basket_id int, date string, tic string, close double, macd double", rows
    )
    states = build_state_vectors(panel, ["basket_id"], ["macd"], cash=9.0)
    assert steps_with(states, "Exchange", "buf") == 2
    assert steps_with(states, "Exchange", "entries|close") == 0
    expected = [(0, [9, 1, 3, 0, 0, 2, 4]), (1, [9, None, 5, 0, 0, None, 6])]
    assert collect_tuples(states, "step", "state") == expected


def test_minute_partitions_are_sized_by_panel_row_count(spark, landed, monkeypatch):
    monkeypatch.setattr("tickloom.operators.skew.ROWS_PER_TASK", 23, raising=False)
    indicators = minutes.minute_indicators(spark, landed)
    assert indicators.rdd.getNumPartitions() >= 3 * 391 / 23


def test_minute_indicators_sort_once_for_exponential_decay(spark, landed, steps_with):
    assert steps_with(minutes.minute_indicators(spark, landed), "Sort", "_block") == 1


@pytest.mark.parametrize(("max_rows", "n_shuffles"), [(100, 1), (5, 2)])
def test_minute_bars_are_shuffled_once_unless_ticker_exceeds_row_limit(
    spark, tmp_path, monkeypatch, steps_with, max_rows, n_shuffles
):
    monkeypatch.setattr("tickloom.operators.chunks.MAX_UNMERGED_ROWS", max_rows)
    rows = [
        *[make_minute_bar("A", "2026-01-05 10:00", 1.0, close=None)] * 2,
        make_minute_bar("A", "2026-01-05 10:00", 9.0, fetched_at=datetime(2026, 5, 1)),
        make_minute_bar("A", "2026-01-05 11:00", 2.0),
        make_minute_bar("A", "2026-01-05 11:30", 8.0, fetched_at=None),
        make_minute_bar("A", "2026-01-05 12:00", 3.0, close=None, volume=None),
        make_minute_bar("B", "2026-01-06 09:30", 4.0),
        make_minute_bar("B", "2026-01-06 16:00", 5.0),
        make_minute_bar("A", "2026-01-07 09:31", 6.0),
        make_minute_bar("A", "2026-02-02 12:00", 7.0, vwap=None),
    ]
    tables = {
        "baskets": [make_basket(1)],
        "basket_members": [(1, "A"), (1, "B")],
        "minute_bars": rows,
    }
    landing = LandingZone(spark, write_landing_tables(tmp_path, **tables))
    raw = landing.table("minute_bars")
    chunks = landing.chunks()
    observed = filter_to_chunks(landing.chunk_runs(raw, chunks), chunks)
    assert steps_with(observed, "Exchange", "timestamp") == n_shuffles
    expected = build_minute_runs(
        select_chunk_minutes(raw, landing.members(), chunks), CHUNK_KEY
    )
    assert_same_rows(
        with_session_open_rows(workspace.materialize(observed), CHUNK_KEY), expected
    )


def test_compressed_daily_panel_preserves_order_and_index(spark, landed, scratch):
    daily.build_daily_dataset(spark, landed)
    written = read_compressed(scratch, "daily_dataset")
    assert (list(written["Unnamed: 0"]), list(written.close)) == (
        [0, 1, 2],
        [10, 12, 20],
    )


def test_bar_observations_leave_no_intermediate_files(spark, landed, scratch):
    vectors = bar_datasets.prepare_bar_observations(spark, landed)
    closes = [state[1] for _, state in collect_tuples(vectors, "step", "state")]
    assert closes == list(read_compressed(scratch, "bar_dataset").close)
    assert {file.parent.name for file in scratch.rglob("part-*.parquet")} == {
        "split=train"
    }
