"""Physical plan checks for performance regressions that only surface at scale."""

import re
from types import SimpleNamespace

import pyarrow.compute as pc
import pytest

from tests.compare import assert_same_rows, run_sql
from tickloom.config import Period
from tickloom.operators.minutes import MAX_BROADCAST_REQUESTS, select_requested
from tickloom.plans import daily
from tickloom.plans.catalog import discover_queries
from tickloom.sources.csv_files import read_panel_csv
from tickloom.sources.tables import LandingZone
from tickloom.workspace import materialize, shared_root

BUILT_IN_ONLY_QUERIES = [
    "synchronize_minutes",
    "minute_indicators",
    "assign_bar_ids",
    "bars_per_day_sweep",
    "pivot_minute_panel",
    "unlagged_smoothed_closes",
    "portfolio_states",
    "buy_and_hold_baselines",
    "variant_scoreboard",
    "sparse_orders",
    "run_summary",
    "training_versus_backtest",
]


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def large_scale_plan(spark, awkward_dir, configure, explain):
    """Return a function that explains a query with automatic broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: explain(discover_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name", [*BUILT_IN_ONLY_QUERIES, "daily_turbulence", "switch_parameter_sweep"]
)
def test_plan_avoids_cross_joins_and_single_partition_shuffles(large_scale_plan, name):
    plan = large_scale_plan(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan
    )
    assert bool(re.search("Python|InArrow|InPandas", plan)) == (
        name not in BUILT_IN_ONLY_QUERIES
    )


def test_assign_bar_ids_prunes_ohlc_columns(large_scale_plan):
    schemas = re.findall("ReadSchema: .*", large_scale_plan("assign_bar_ids"))
    assert any("vwap" in schema for schema in schemas)
    assert not any("close" in schema for schema in schemas)


def test_minutes_are_scanned_once_and_dense_panel_is_not_shuffled(large_scale_plan):
    assert large_scale_plan("assign_bar_ids").count("minute_bars.parquet") == 1
    assert "minute_bars.parquet" not in large_scale_plan("synchronize_minutes")
    nodes = re.findall(r"(\w+) \(\d+\)$", large_scale_plan("bar_ohlcv"), re.MULTILINE)
    after_generate = [
        node for node in nodes[: nodes.index("Generate")] if node != "Project"
    ]
    assert after_generate[-3:] == ["HashAggregate", "Exchange", "HashAggregate"]


def test_turbulence_reuses_materialized_calendar_and_returns(large_scale_plan):
    plan = large_scale_plan("daily_turbulence")
    assert "daily_bars.parquet" not in plan and plan.count("hashpartitioning") <= 14


def test_daily_observations_use_complete_variant_panels(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(daily, "scratch_folder", lambda *_: str(tmp_path))
    daily.prepare_daily_observations(spark, awkward_dir)
    schema = "basket_id bigint, date date, tic string, close double"
    written_df = read_panel_csv(spark, f"{tmp_path}/price_variants/variant=ema", schema)
    expected = run_sql("price_variant_features", awkward_dir).filter(
        pc.field("variant") == "ema"
    )
    assert_same_rows(written_df, expected.select(written_df.columns))


def test_indicators_add_no_shuffle_to_aligned_panel(large_scale_plan):
    aligned_plan, indicators_plan = map(
        large_scale_plan, ["synchronize_minutes", "minute_indicators"]
    )
    assert indicators_plan.count("hashpartitioning") == aligned_plan.count(
        "hashpartitioning"
    )


def test_preview_limit_is_applied_before_shuffle(large_scale_plan):
    assert "row_number(), 5, Partial" in large_scale_plan("daily_head_tail")


def test_ticker_and_date_filters_are_pushed_down(spark, awkward_dir, explain):
    bars_df = daily.read_daily_bars(
        spark, awkward_dir, ["AAA", "FLAT"], Period("2026", "2026-04-31")
    )
    pushed_filters = re.search("PushedFilters: .*", explain(bars_df)).group()
    assert (
        "In(tic, [AAA,FLAT])" in pushed_filters
        and "LessThan(date,2026-05-01)" in pushed_filters
    )


@pytest.mark.parametrize("too_many", [False, True])
def test_requests_over_broadcast_limit_are_joined_after_dedup(
    spark, awkward_dir, configure, explain, too_many
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    landing = LandingZone(spark, awkward_dir)
    requests_df = landing.members().join(landing.table("baskets"), "basket_id")
    max_requests = MAX_BROADCAST_REQUESTS + too_many
    plan = explain(
        select_requested(landing.table("minute_bars"), requests_df, max_requests)
    )
    assert ("BroadcastHashJoin" in plan, "partial_min_by" in plan) == (
        not too_many,
        too_many,
    )


def test_materialize_writes_under_shared_root(spark):
    root = shared_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
