"""Tests that streams match their batch results despite out-of-order data, restarts and crashes."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    make_basket,
    make_df,
    write_landing_tables,
    make_minute_bar,
    corrupt_unmatched_files,
    collect_tuples,
)
from tests.compare import assert_same_rows, run_sql
from tickloom import workspace
from tickloom.sources.tables import LandingZone
from tickloom.streaming.catalog import STREAMS
from tickloom.streaming.daily import SmoothedCloseStream
from tickloom.streaming.minutes import FeedGapStream, ValueBarStream
from tickloom.streaming.strategies import (
    CURVE_POINTS,
    DrawdownStream,
    SwitchDecisionStream,
)
from tickloom.streaming.summaries import find_backlog

DEFINITIONS = {
    "session_minutes": "stream_minute_ingest",
    "basket_values": "stream_basket_value",
    "value_bars": "stream_value_bars",
    "feed_gaps": "stream_feed_gaps",
    "smoothed_closes": "stream_smoothed_closes",
    "drawdowns": "stream_drawdown_monitor",
    "decisions": "stream_switch_decisions",
    "positions": "stream_positions",
    "training_status": "stream_training_status",
}


def crash_after(job, method_name):
    """Run the job and inject a failure after the first call to `method_name` returns."""
    original_method = getattr(job, method_name)

    def call_then_crash(*args):
        original_method(*args)
        raise RuntimeError("made-up crash")

    setattr(job, method_name, call_then_crash)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up()


@pytest.fixture(scope="module")
def outcomes(spark, start_all, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_failures(name):
        stream_cls = STREAMS[name]
        tables = generate_edge_case_tables()
        data_dir = root / name / "data"
        rows = tables.pop(stream_cls.source)
        landing = LandingZone(spark, write_landing_tables(data_dir, **tables))

        def create_job():
            job = stream_cls(landing, str(root / name / "store"), files_per_batch=1)
            job.parts_per_merge = 3
            return job

        write_landing_tables(data_dir, **{stream_cls.source: rows[0::3]})
        crash_after(create_job(), "commit_batch")
        create_job().catch_up()
        write_landing_tables(data_dir, **{stream_cls.source: rows[1::3]})
        crash_after(create_job(), "update")
        write_landing_tables(data_dir, **{stream_cls.source: []})
        write_landing_tables(data_dir, **{stream_cls.source: rows[2::3]})
        return create_job().catch_up().toArrow()

    return start_all(run_with_failures)


@pytest.mark.parametrize("case", STREAMS)
def test_stream_matches_batch_result_after_recovery(outcomes, awkward_dir, case):
    expected = run_sql(DEFINITIONS[case], awkward_dir)
    assert_same_rows(outcomes[case].result().select(expected.column_names), expected)


def test_decisions_are_incremental_and_state_survives_restarts(
    spark, awkward_dir, tmp_path
):
    curves = generate_edge_case_tables()["candidate_curves"]
    counts = []
    for steps in (range(-5, 11), range(11, 16), range(16, 27), range(27, 99)):
        data_dir = write_landing_tables(
            tmp_path / "data",
            candidate_curves=[row for row in curves if row[2] in steps],
        )
        decisions_df = SwitchDecisionStream(
            LandingZone(spark, data_dir), str(tmp_path / "store")
        ).catch_up()
        counts.append(decisions_df.count())
    assert 0 < counts[0] < counts[1] < counts[2] < counts[3]
    assert_same_rows(
        decisions_df.drop("anchors"), run_sql("stream_switch_decisions", awkward_dir)
    )


@pytest.mark.parametrize(
    "name, time_column", [("drawdowns", 2), ("smoothed_closes", 1)]
)
def test_in_order_rows_update_summaries_incrementally(
    spark, awkward_dir, tmp_path, name, time_column
):
    job = STREAMS[name](LandingZone(spark, tmp_path / "data"), str(tmp_path / "store"))
    rows = generate_edge_case_tables()[job.source]
    times = sorted({row[time_column] for row in rows})
    for batch_times in (times[:8], times[8:-2], times[-2:]):
        write_landing_tables(
            tmp_path / "data",
            **{job.source: [row for row in rows if row[time_column] in batch_times]},
        )
        result_df = job.catch_up()
    expected = run_sql(DEFINITIONS[name], awkward_dir)
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_only_curves_with_late_points_are_reprocessed(spark, tmp_path):
    curves = [
        (1, strategy, step, date(2026, 1, 5), 9.0)
        for strategy in (0, 1)
        for step in (0, 2)
    ]
    landing = LandingZone(
        spark, write_landing_tables(tmp_path / "data", candidate_curves=curves)
    )
    job = DrawdownStream(landing, str(tmp_path / "store"))
    job.catch_up()
    store = job.store()
    new_points_df = store.append(
        CURVE_POINTS,
        make_df(spark, CURVE_POINTS.schema, [(1, 0, 3, 8.0), (1, 1, 1, 8.0)]),
    )
    backlog = find_backlog(
        store, job.result, CURVE_POINTS, new_points_df, expr("step <= last_step")
    )
    assert collect_tuples(backlog.summaries, "strategy", "n_points") == [(0, 2)]
    assert collect_tuples(backlog.rows, "strategy", "step") == [
        (0, 3),
        (1, 0),
        (1, 1),
        (1, 2),
    ]


def test_decisions_include_ensembles_missing_from_roster(spark, awkward_dir, tmp_path):
    landing = LandingZone(spark, awkward_dir)
    empty_roster_df = landing.table("candidate_curves").limit(0)
    decisions_df = SwitchDecisionStream(
        landing, str(tmp_path), roster=empty_roster_df
    ).catch_up()
    assert_same_rows(
        decisions_df.drop("anchors"), run_sql("stream_switch_decisions", awkward_dir)
    )


def test_late_strategy_recomputes_ensemble_decisions(spark, tmp_path):
    def make_points(strategies, steps):
        day = date(2026, 1, 5)
        return [
            (1, strategy, step, day, 100.0 + strategy * step)
            for strategy in strategies
            for step in steps
        ]

    def create_job():
        return SwitchDecisionStream(
            LandingZone(spark, tmp_path / "data"), str(tmp_path / "store")
        )

    data_dir = write_landing_tables(
        tmp_path / "data", candidate_curves=make_points([0, 1], range(13))
    )
    assert collect_tuples(create_job().catch_up(), "step", "strategy") == [(10, 1)]
    write_landing_tables(
        tmp_path / "data",
        candidate_curves=make_points([2], range(30))
        + make_points([0, 1], range(13, 30)),
    )
    decisions_df = create_job().catch_up().drop("anchors")
    assert collect_tuples(decisions_df, "step", "strategy") == [
        (10, 2),
        (14, 2),
        (21, 2),
        (28, 2),
    ]
    assert_same_rows(decisions_df, run_sql("stream_switch_decisions", data_dir))


def test_late_row_skips_unaffected_files_and_cleans_up_scratch(
    spark, tmp_path, monkeypatch
):
    basket_ids = range(1, 21)
    days = ("2026-01-05", "2026-02-05")
    data_dir = write_landing_tables(
        tmp_path / "data",
        baskets=[make_basket(basket_id) for basket_id in basket_ids],
        basket_members=[(basket_id, "A") for basket_id in basket_ids],
        minute_bars=[
            make_minute_bar("A", f"{day} 10:00", 10.0, basket_id)
            for basket_id in basket_ids
            for day in days
        ],
    )
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "scratch"))
    job = ValueBarStream(
        LandingZone(spark, data_dir), str(tmp_path / "store"), threshold=1500
    )
    job.catch_up()
    minutes_dir = tmp_path / "store" / "session_minutes"
    assert (
        corrupt_unmatched_files(
            minutes_dir, basket_id=7, timestamp=datetime(2026, 2, 5, 10)
        )
        > 10
    )
    write_landing_tables(
        tmp_path / "data",
        minute_bars=[make_minute_bar("A", "2026-02-05 10:01", 5.0, 7)],
    )
    assert collect_tuples(
        job.catch_up().filter("basket_id = 7"), "bar_id", "volume"
    ) == [(0, 100), (1, 200)]
    assert not list((tmp_path / "scratch").iterdir())


def test_late_minute_recomputes_later_bars_and_deletes_stale_bars(spark, tmp_path):
    data_dir = write_landing_tables(
        tmp_path / "data", baskets=[make_basket(1)], basket_members=[(1, "A")]
    )
    job = ValueBarStream(
        LandingZone(spark, data_dir), str(tmp_path / "store"), threshold=1500
    )
    on_time_rows = [
        make_minute_bar("A", f"2026-01-05 {hour}:00") for hour in (10, 11, 12, 13)
    ]
    write_landing_tables(tmp_path / "data", minute_bars=on_time_rows)
    assert collect_tuples(job.catch_up(), "bar_id", "volume") == [
        (0, 100),
        (1, 100),
        (2, 200),
    ]
    write_landing_tables(
        tmp_path / "data",
        minute_bars=[make_minute_bar("A", "2026-01-05 11:30", volume=300.0)],
    )
    assert collect_tuples(job.catch_up(), "bar_id", "volume") == [
        (0, 100),
        (1, 100),
        (3, 300),
        (4, 200),
    ]
    with pytest.raises(ValueError, match="with threshold 1500"):
        ValueBarStream(job.landing, job.folder, threshold=2000).catch_up()


def test_late_rows_split_and_remove_feed_gaps(spark, tmp_path):
    job = FeedGapStream(LandingZone(spark, tmp_path / "data"), str(tmp_path / "store"))
    batches = [
        (["10:00", "10:40"], [39]),
        (["10:16"], [15, 23]),
        (["10:01", "10:30"], []),
    ]
    for times, expected_gaps in batches:
        write_landing_tables(
            tmp_path / "data",
            minute_bars=[make_minute_bar("A", f"2026-01-05 {t}") for t in times],
        )
        assert collect_tuples(job.catch_up(), "n_missing") == [
            (gap,) for gap in expected_gaps
        ]


def test_ticker_is_removed_when_its_only_close_is_updated_to_null(spark, tmp_path):
    job = SmoothedCloseStream(
        LandingZone(spark, tmp_path / "data"), str(tmp_path / "store")
    )
    for fetch_day, close, expected in [(6, 10.0, [("A", 10)]), (7, None, [])]:
        bar = (
            "A",
            date(2026, 1, 5),
            1.0,
            1.0,
            1.0,
            close,
            1.0,
            datetime(2026, 1, fetch_day),
        )
        write_landing_tables(tmp_path / "data", daily_bars=[bar])
        assert collect_tuples(job.catch_up(), "tic", "close_ema") == expected
