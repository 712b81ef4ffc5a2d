"""Tests for atomic store commits and the incremental append and upsert jobs."""

import math
from datetime import date, datetime, time

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.builders import (
    make_basket,
    collect_column,
    get_file_mtimes,
    make_df,
    write_landing_tables,
    make_minute_bar,
    collect_tuples,
)
from tests.compare import assert_same_rows, run_sql
from tickloom.jobs.bar_append import append_bars, append_sessions, read_bars
from tickloom.jobs.daily_upsert import upsert_daily_bars
from tickloom.jobs.reports import read_report
from tickloom.sources.layout import Layout
from tickloom.sources.store import Store, Table
from tickloom.sources.tables import LandingZone

PRICES = Table("prices", ("tic",), "tic string, close double")


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def prices(spark):
    return lambda *rows: make_df(spark, PRICES.schema, rows)


@pytest.fixture
def landing(spark, tmp_path):
    """Create a landing zone with one basket that has rows in the first two of its three chunks."""
    data_dir = write_landing_tables(
        tmp_path / "data",
        baskets=[make_basket(1, "2026-01-01", "2026-04-01", bars_per_day=1)],
        basket_members=[(1, "A")],
        minute_bars=[
            make_minute_bar("A", "2026-01-05 10:00", 10.0),
            make_minute_bar("A", "2026-02-02 10:00", 20.0),
        ],
    )
    return LandingZone(spark, data_dir)


def test_commit_publishes_changes_atomically(spark, tmp_path, prices):
    store = Store(spark, tmp_path)
    store.append(PRICES, prices(("A", 1.0), ("A", 2.0), ("B", 3.0), ("C", 4.0)))
    store.commit()
    store.upsert(PRICES, prices(("A", 5.0)))
    store.retire(PRICES, prices(("B", None), ("C", None)))
    store.append(PRICES, prices(("C", 6.0)))
    assert collect_column(Store(spark, tmp_path).read(PRICES), "close") == [1, 2, 3, 4]
    store.commit()
    assert collect_column(Store(spark, tmp_path).read(PRICES), "close") == [5, 6]


def test_compaction_preserves_rows_and_previous_snapshot_files(spark, tmp_path, prices):
    store = Store(spark, tmp_path)
    for close in (1.0, 2.0):
        store.upsert(PRICES, prices(("A", close), (str(close), close)))
    store.commit()
    before_df = store.read(PRICES)
    reopened_store = Store(spark, tmp_path)
    reopened_store.compact()
    reopened_store.commit()
    after_df = Store(spark, tmp_path).read(PRICES)
    assert len({file.rsplit("/", 1)[0] for file in after_df.inputFiles()}) == 1
    assert_same_rows(after_df, before_df)


def test_fold_updates_merges_similar_sized_parts_and_skips_larger_part(
    spark, tmp_path, prices
):
    store = Store(spark, tmp_path)
    large_part_df = store.append(
        PRICES, prices(("A", 1.0), ("B", 2.0), *[("C", 3.0)] * 20)
    )
    store.upsert(PRICES, prices(("A", 4.0), ("D", 5.0), ("E", 6.0)))
    store.retire(PRICES, prices(("B", None), ("E", None)))
    store.upsert(PRICES, prices(("D", 7.0)))
    store.fold_updates(min_parts=3)
    files = store.read(PRICES).inputFiles()
    assert len({file.rsplit("/", 1)[0] for file in files}) == 3
    assert set(large_part_df.inputFiles()) <= set(files)
    assert collect_column(store.read(PRICES), "close") == [3] * 20 + [4, 7]


def test_upserting_new_keys_adds_no_tombstones(spark, tmp_path, prices):
    store = Store(spark, tmp_path)
    files = [store.upsert(PRICES, prices((tic, 1.0))).inputFiles() for tic in "AB"]
    assert sorted(store.read(PRICES).inputFiles()) == sorted(files[0] + files[1])


def test_small_batches_have_logarithmic_write_amplification(spark, tmp_path, prices):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows for file in get_file_mtimes(tmp_path)
        )

    store, n_batches = Store(spark, tmp_path), 32
    for batch in range(n_batches):
        store.append(PRICES, prices(*[(str(batch), 1.0)] * 100).coalesce(1))
        store.fold_updates(min_parts=4)
        store.commit()
        assert len(store.read(PRICES).inputFiles()) <= 4 + math.log2(n_batches)
    assert count_rows_on_disk() <= 100 * n_batches * math.log2(n_batches)

    other_store = Store(spark, tmp_path)
    other_store.remove_own_unused_parts(kept_versions=1)
    assert (
        len(other_store.unused_parts(kept_versions=1))
        > len(other_store.unused_parts())
        > 0
    )
    store.remove_own_unused_parts(kept_versions=1)
    assert count_rows_on_disk() == other_store.read(PRICES).count() == 100 * n_batches


def test_lookup_pushes_down_key_range_filter(spark, tmp_path, prices, capsys):
    store = Store(spark, tmp_path)
    table = PRICES._replace(layout=Layout(sorted_by="tic"))
    stored_df = store.append(
        table, prices(*zip("DBEAC", [4.0, 2.0, 5.0, 1.0, 3.0])).coalesce(1)
    )
    assert [row.tic for row in stored_df.collect()] == list("ABCDE")
    matched_df = store.lookup(table, prices(("B", None), ("D", None), ("D", 0.0)))
    assert collect_column(matched_df, "close") == [2, 4]
    matched_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(tic,B), LessThanOrEqual(tic,D)" in capsys.readouterr().out
    )
    assert not store.lookup(table, prices()).inputFiles()


def test_conflicting_commit_fails(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    for _ in range(2):
        with pytest.raises(FileExistsError):
            second_writer.commit()


def test_append_bars_extends_open_bar_idempotently(spark, landing, tmp_path):
    panel_df = landing.minute_panel(reused=True)
    store = Store(spark, tmp_path / "store")
    append_bars(store, panel_df.filter("month(timestamp) = 1"), landing.bar_targets())
    for _ in range(2):
        append_bars(store, panel_df, landing.bar_targets())
        bars_df = read_bars(Store(spark, tmp_path / "store"))
        assert collect_tuples(bars_df, "bar_id", "threshold", "duration", "volume") == [
            (0, 1000, 30, 0),
            (1, 1000, 391, 100),
            (3, 1000, 361, 100),
        ]


def test_new_ticker_inherits_open_bar_start_time_and_duration(spark, landing, tmp_path):
    store = Store(spark, tmp_path / "store")
    append_bars(store, landing.minute_panel(reused=True), landing.bar_targets())
    new_ticker_row = make_minute_bar("B", "2026-03-02 10:00", volume=1.0)
    write_landing_tables(
        tmp_path / "data", basket_members=[(1, "B")], minute_bars=[new_ticker_row]
    )
    append_bars(store, landing.minute_panel(reused=True))
    open_bar = collect_tuples(
        read_bars(store).filter("bar_id = 2"), "tic", "start_time", "duration"
    )
    assert open_bar == [(tic, datetime(2026, 2, 2, 10), 361 + 391) for tic in "AB"]


def test_append_sessions_forward_fills_last_stored_prices(spark, landing, tmp_path):
    session_store = Store(spark, tmp_path / "sessions")
    full_panel_store = Store(spark, tmp_path / "whole")
    write_landing_tables(tmp_path / "data", basket_members=[(1, "B")])
    batches = [
        [make_minute_bar("B", "2026-02-02 15:00", 7.0, high=9.0, low=6.0)],
        [
            make_minute_bar("A", "2026-03-02 11:00", vwap=None),
            make_minute_bar("A", "2026-03-09 09:30"),
        ],
    ]
    for batch, last_observed in zip(batches, ["2026-02-02 15:00", "2026-03-09 09:30"]):
        write_landing_tables(tmp_path / "data", minute_bars=batch)
        append_sessions(landing, session_store, str(tmp_path / last_observed[:10]))
        panel_df = landing.minute_panel(reused=True).filter(
            col("timestamp") <= last_observed
        )
        append_bars(full_panel_store, panel_df, landing.bar_targets())
    append_sessions(landing, session_store, str(tmp_path / "again"))
    assert_same_rows(read_bars(session_store), read_bars(full_panel_store))
    assert (
        collect_column(read_bars(session_store).filter("tic = 'B'"), "high", "bar_id")[
            -1
        ]
        == 9
    )


def test_every_ingested_minute_is_aggregated_or_reported_late(spark, landing, tmp_path):
    def make_fetched_bar(local_time, volume, fetch_day):
        return make_minute_bar(
            "A", local_time, volume=volume, fetched_at=datetime(2026, 4, fetch_day)
        )

    batches = [
        [],
        [
            make_fetched_bar("2026-02-02 14:00", 1000.0, 1),
            make_fetched_bar("2026-02-03 10:00", 10.0, 2),
        ],
        [
            make_fetched_bar("2026-01-05 11:00", 7.0, 3),
            make_fetched_bar("2026-01-05 10:00", 999.0, 3),
        ],
        [],
    ]
    for batch_id, batch in enumerate(batches):
        write_landing_tables(tmp_path / "data", minute_bars=batch)
        store = Store(spark, tmp_path / "store")
        output_dir = str(tmp_path / str(batch_id))
        append_sessions(landing, store, output_dir)
    late_df = read_report(spark, output_dir, "late_minutes")
    assert collect_tuples(late_df, "timestamp", "volume") == [
        ("2026-01-05 11:00:00", "7.0")
    ]
    assert sum(collect_column(read_bars(store), "volume")) == 1210
    assert sum(collect_column(read_bars(store), "duration")) == 2 * 391 + 31
    assert sum(collect_column(landing.session_minutes(), "volume")) == 1210 + 7


def test_backdated_rows_and_new_basket_members_are_not_lost(spark, landing, tmp_path):
    def make_backdated_bar(symbol, local_time, volume):
        return make_minute_bar(
            symbol, local_time, volume=volume, fetched_at=datetime(2026, 3, 1)
        )

    non_member_rows = [
        make_backdated_bar("NEW", "2026-01-05 12:00", 3.0),
        make_backdated_bar("NEW", "2026-02-04 10:00", 40.0),
    ]
    backdated_rows = [
        make_backdated_bar("A", "2026-01-05 11:00", 7.0),
        make_backdated_bar("A", "2026-02-03 10:00", 10.0),
    ]
    batches = [{"minute_bars": rows} for rows in (non_member_rows, backdated_rows)]
    for batch_id, batch in enumerate([*batches, {"basket_members": [(1, "NEW")]}]):
        write_landing_tables(tmp_path / "data", **batch)
        store = Store(spark, tmp_path / "store")
        output_dir = str(tmp_path / str(batch_id))
        append_sessions(landing, store, output_dir)
    late_df = read_report(spark, output_dir, "late_minutes")
    assert collect_tuples(late_df, "tic", "volume") == [("A", "7.0"), ("NEW", "3.0")]
    assert sum(collect_column(read_bars(store), "volume")) == 250
    assert sum(collect_column(landing.session_minutes(), "volume")) == 250 + 7 + 3


def test_daily_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    raw_df = LandingZone(spark, awkward_dir).table("daily_bars")
    recent_df = raw_df.filter("fetched_at >= '2026-03-01'")
    old_df = raw_df.filter("fetched_at < '2026-03-01'")
    for batch_df in (recent_df, old_df, old_df):
        result_df = upsert_daily_bars(Store(spark, tmp_path), batch_df)
    assert_same_rows(result_df, run_sql("upsert_daily_bars", awkward_dir))
