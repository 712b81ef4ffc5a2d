"""Tests for request chunking, trading sessions, and minute bar deduplication and alignment."""

import hashlib
from datetime import date, datetime, time

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import convert_timezone, expr, lit

from tests.builders import (
    NAN,
    make_basket,
    collect_column,
    make_df,
    write_landing_tables,
    make_minute_bar,
    collect_tuples,
)
from tickloom.config import TradingSession
from tickloom.functions.market_time import to_local_time
from tickloom.operators.align import build_session_grid
from tickloom.operators.requests import (
    split_into_month_chunks,
    summarize_ticker_universes,
)
from tickloom.sources.tables import (
    SCHEMAS,
    AdHocLandingZone,
    LandingZone,
    DatasetRequest,
)


@pytest.fixture
def landed(spark, tmp_path):
    def make_landing_zone(*bars, **options):
        members = [(1, "A"), (1, "B")]
        data_dir = write_landing_tables(
            tmp_path, baskets=[make_basket(1)], basket_members=members, minute_bars=bars
        )
        return LandingZone(spark, data_dir, **options)

    return make_landing_zone


def test_month_end_clamping_carries_over_to_later_chunks(spark):
    chunks = split_into_month_chunks(
        make_df(spark, SCHEMAS["baskets"], [make_basket(1, "2024-01-31", "2024-04-10")])
    )
    assert collect_column(chunks, "chunk_end") == [
        date(2024, 2, 29),
        date(2024, 3, 29),
        date(2024, 4, 10),
    ]


_days = st.dates(date(2019, 1, 1), date(2026, 12, 31))


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(_days, _days, st.integers(1, 30)), min_size=40, max_size=60))
def test_chunks_match_iterative_month_addition(spark, requests):
    expected = []
    for basket_id, (start, end, months) in enumerate(requests):
        while start < end:
            chunk_end = min((start + pd.DateOffset(months=months)).date(), end)
            expected.append((basket_id, start, chunk_end))
            start = chunk_end
    rows = [
        (i, None, *dates, None, months) for i, (*dates, months) in enumerate(requests)
    ]
    chunks = split_into_month_chunks(make_df(spark, SCHEMAS["baskets"], rows))
    assert collect_tuples(chunks, "basket_id", "chunk_start", "chunk_end") == expected


def test_max_int_chunk_size_produces_single_chunk(spark):
    chunks = split_into_month_chunks(
        make_df(spark, SCHEMAS["baskets"], [make_basket(1, chunk_months=2**31 - 1)])
    )
    assert collect_column(chunks, "chunk_no") == [1]


def test_universe_key_ignores_order_but_not_duplicates(spark):
    member_rows = [(1, "B"), (1, "A"), (2, "A"), (2, "B"), (3, "A"), (3, "B"), (3, "A")]
    universes = summarize_ticker_universes(
        make_df(spark, SCHEMAS["basket_members"], member_rows)
    )
    assert collect_column(universes, "n_sharing", "basket_id") == [2, 2, 1]
    keys = collect_column(universes, "universe_key", "basket_id")
    assert keys[2] == hashlib.md5(b"A,A,B").hexdigest()[:8]


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Asia/Kathmandu", "Europe/London"]
)
def test_local_time_matches_spark_convert_timezone_for_full_year(spark, zone):
    timestamps = spark.range(0, 366 * 48).select(
        expr("timestamp_ntz'2026-01-01 00:00:00.5' + id * interval 30 minutes").alias(
            "utc"
        )
    )
    expected = convert_timezone(lit("UTC"), lit(zone), "utc")
    assert timestamps.where(to_local_time("utc", zone) != expected).isEmpty()


def test_session_bounds_are_inclusive_across_dst_transition(landed):
    times = ["09:29", "09:30", "12:00:30", "16:00", "16:01"]
    days = ["2026-03-06", "2026-03-09"]
    landing = landed(
        *(
            make_minute_bar("A", f"{day} {time_str}")
            for day in days
            for time_str in times
        )
    )
    actual = [
        f"{timestamp:%F %R}"
        for timestamp in collect_column(landing.session_minutes(), "timestamp")
    ]
    assert actual == [
        f"{day} {time_str}" for day in days for time_str in ("09:30", "16:00")
    ]


def test_deduplication_keeps_earliest_fetch_even_with_nulls(landed):
    landing = landed(
        make_minute_bar("A", "2026-01-05 10:00", 20.0, fetched_at=datetime(2026, 1, 9)),
        make_minute_bar(
            "A",
            "2026-01-05 10:00",
            fetched_at=datetime(2026, 1, 6),
            close=NAN,
            volume=-1,
        ),
    )
    assert collect_tuples(landing.minute_bars(), "open", "close", "volume") == [
        (10.0, None, None)
    ]


def test_forward_fills_across_sessions_and_backfills_leading_gaps(landed):
    panel = landed(
        make_minute_bar("A", "2026-01-02 15:59", 10.0),
        make_minute_bar("A", "2026-01-05 09:32", 12.0, close=None),
        make_minute_bar("A", "2026-01-05 09:34", 14.0),
        make_minute_bar("B", "2026-01-05 09:30", 50.0),
    ).minute_panel()
    rows = panel.where("tic = 'A'").orderBy("timestamp").collect()
    assert [row.open for row in rows] == [10.0] * 393 + [12.0] * 2 + [14.0] * 387
    assert [row.close for row in rows] == [10.0] * 395 + [14.0] * 387
    assert [i for i, row in enumerate(rows) if row.volume] == [389, 393, 395]
    assert collect_column(panel.where("tic = 'B'"), "close") == [50.0] * 782


def test_session_grid_uses_custom_trading_session(landed):
    london = TradingSession("Europe/London", time(8, 0), time(16, 30))
    landing = landed(make_minute_bar("A", "2026-01-05 04:00"), session=london)
    grid = collect_column(
        build_session_grid(landing.session_minutes(), session=london), "timestamp"
    )
    assert (len(grid), grid[0]) == (511, datetime(2026, 1, 5, 8))
    assert collect_column(landing.minute_panel(), "timestamp") == grid


def test_ad_hoc_request_reads_downloads_from_all_baskets(spark, tmp_path):
    bars = [
        make_minute_bar("A", "2026-01-05 10:00", basket_id=1),
        make_minute_bar("A", "2026-01-05 10:00", basket_id=2),
        make_minute_bar("B", "2026-01-05 10:00", basket_id=3),
        make_minute_bar("C", "2026-01-05 10:00"),
        make_minute_bar("A", "2026-01-06 10:00"),
    ]
    request = DatasetRequest(
        date(2026, 1, 5), date(2026, 1, 6), ["A", "B"], bars_per_day=3
    )
    landing = AdHocLandingZone(
        spark, write_landing_tables(tmp_path, minute_bars=bars), request
    )
    assert collect_tuples(landing.session_minutes(), "basket_id", "tic") == [
        (0, "A"),
        (0, "B"),
    ]
    assert collect_column(landing.bar_targets(), "bars_per_day") == [3]
