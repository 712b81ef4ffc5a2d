"""End-to-end tests for the command-line jobs."""

from functools import partial

import pandas as pd
import pytest

from tests.builders import collect_column, collect_tuples
from tickloom.cli import main
from tickloom.jobs.reports import read_report

# Each workflow lists dependent commands in order, followed by the last one's expected output path.
WORKFLOWS = {
    "minute_store": (
        "ingest --data DATA --store TMP/store --output TMP/a",
        "refresh --data DATA --store TMP/store --output TMP/b --since 2026-05-01",
        "compact --store TMP/store",
        "unused-parts --store TMP/store",
        "store/_manifests/000000000003.json",
    ),
    "daily_agents": (
        "daily-dataset --data DATA --output TMP/a --period 2026-03 2026-06",
        "price-variants --panel TMP/a/daily_dataset --output TMP/b --beta 0.5 --no-lag",
        "daily-observations --panel TMP/a/daily_dataset --output TMP/c "
        "--variants TMP/b/price_variants",
        "c/observations/variant=ema/split=train",
    ),
    "bar_table": (
        "append-bars --data DATA --store TMP --output TMP/a",
        "a/reports/late_minutes",
    ),
    "daily_table": (
        "upsert-daily --data DATA --store TMP --since 2026-01-01",
        "daily_bars",
    ),
    "backtests": (
        "backtest-report --data DATA --output TMP --risk-free 0.04",
        "equity_curves",
    ),
    "accounts": (
        "switched-accounts --data DATA --output TMP",
        "ensembles/1/results/results.csv",
    ),
    "positions": (
        "reconcile-positions --data DATA --output TMP",
        "reports/position_breaks",
    ),
    "decisions": (
        "stream decisions --data DATA --store TMP --roster DATA/candidate_curves.parquet",
        "decisions",
    ),
    "training": (
        "training-curves --landed DATA --output TMP --smooth 1",
        "training_curves",
    ),
}


def run_in(data, folder, command):
    """Run a CLI command, replacing `DATA` and `TMP` with the input and temporary directories."""
    return main(
        [arg.replace("DATA", data).replace("TMP", folder) for arg in command.split()]
    )


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return partial(run_in, awkward_dir, str(tmp_path))


@pytest.fixture(scope="module")
def routines(spark, start_all, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("routines")

    def run_workflow(name):
        *commands, output_path = WORKFLOWS[name]
        exit_codes = {
            run_in(awkward_dir, str(root / name), command) for command in commands
        }
        return exit_codes, (root / name / output_path).exists()

    return start_all(run_workflow)


@pytest.mark.parametrize("case", WORKFLOWS)
def test_workflow_succeeds_and_writes_output(routines, case):
    assert routines[case].result() == ({0}, True)


def test_builds_observations_from_minute_bars(spark, run, tmp_path, capsys):
    assert (
        run(
            "bar-dataset --data DATA --store TMP/store --output TMP/a --indicators rsi_14"
        )
        == 0
    )
    assert "rejected_chunk" in capsys.readouterr().out
    failures = dict(read_report(spark, tmp_path / "a", "failed_baskets").collect())
    assert [failures[basket_id] for basket_id in "4567"] == [
        "rejected_chunk",
        "threshold_below_one",
        "empty_date_range",
        "no_session_minutes",
    ]
    files = sorted((tmp_path / "a" / "bar_dataset").glob("part-*.csv"))
    written = pd.concat(pd.read_csv(file, keep_default_na=False) for file in files)
    keys = list(zip(written.basket_id, written.date, written.tic))
    assert keys == sorted(keys) and written.columns[0] == "basket_id"

    command = "bar-observations --panel TMP/a/bar_dataset --output TMP/b --features rsi_14 hhi"
    assert run(f"{command} --train 2026-01 2026-03 --trade 2026-03 2026-13") == 0
    observation_sets = read_report(spark, tmp_path / "b", "observation_sets").collect()
    assert all(
        int(row.state_length) == 1 + 4 * int(row.n_tickers) for row in observation_sets
    )
    partition_dirs = (tmp_path / "b" / "observations").glob("split=*")
    assert sorted(path.name for path in partition_dirs) == [
        "split=trade",
        "split=train",
    ]


def test_ad_hoc_ingest_uses_requested_chunk_size(spark, run, tmp_path):
    request = "--request 2026-01-01 2026-06-01 --tickers AAA aaa --chunk-months 3"
    assert run(f"ingest --data DATA {request} --store TMP/store --output TMP/out") == 0
    chunk_report = read_report(spark, tmp_path / "out", "chunks")
    assert collect_column(chunk_report, "chunk_start") == ["2026-01-01", "2026-04-01"]
    assert collect_column(chunk_report, "status") == ["fetched", "fetched"]


def test_builds_daily_panel_for_requested_tickers(spark, run, tmp_path):
    request = "--request 2026-01-05 2026-01-09 --tickers AAA FLAT UNKNOWN"
    assert run(f"daily-dataset --data DATA {request} --output TMP") == 0
    sizes = read_report(spark, tmp_path, "panel_sizes")
    assert collect_tuples(sizes, "n_rows", "n_columns", "n_tickers") == [
        ("8", "18", "2")
    ]


def test_run_summaries_match_backtest_report(spark, run, tmp_path):
    assert run("backtest-report --data DATA --output TMP/a") == 0
    assert run("compare-runs --roots TMP/a --output TMP/b") == 0
    assert run("publish-backtests --data DATA --into TMP/a --output TMP/c") == 0
    metrics = (
        read_report(spark, tmp_path / "a", "performance").toPandas().set_index("run_id")
    )
    expected = metrics[["n_steps", "cumulative_return", "max_drawdown"]].astype(float)
    for output in "bc":
        summary = read_report(spark, tmp_path / output, "run_summary").toPandas()
        summary = summary.set_index(summary.path.str.split("/").str[-4]).sort_index()
        actual = summary[["n_points", "final_return_pct", "max_drawdown_pct"]].astype(
            float
        )
        assert actual.to_numpy() == pytest.approx(
            expected.sort_index().to_numpy() * [1, 100, 100]
        )


def test_switching_options_are_applied_to_orders(spark, run, tmp_path):
    assert (
        run("switching-orders --data DATA --output TMP --windows 10 --share-limit 25")
        == 0
    )
    orders = spark.read.parquet(str(tmp_path / "orders")).where("phase = 'rebalance'")
    assert set(collect_column(orders, "step")) == {10, 20, 30, 40}
    assert min(collect_column(orders, "action")) == -2


@pytest.mark.parametrize(
    "command",
    [
        "list",
        "query month_chunks --data DATA --output TMP",
        "compare-runs --landed DATA --roots p q --output TMP",
        "stream positions --data DATA --store TMP",
    ],
)
def test_commands_print_results(run, capsys, command):
    assert run(command) == 0
    assert len(capsys.readouterr().out.splitlines()) > 5


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("switching-orders --data DATA --output TMP --windows 11", "warm-up"),
        ("backtest-report --data DATA --output DATA", "never overwritten"),
        ("daily-dataset --data TMP/missing --output TMP", "PATH_NOT_FOUND"),
        ("ingest --data DATA --store TMP --output TMP --tickers AAA", "need --request"),
        ("training-curves --output TMP", "give --roots"),
        (
            "bar-dataset --data DATA --store TMP --output TMP --indicators obv",
            "unknown indicator",
        ),
        (
            "daily-observations --panel TMP --variants TMP/typo --output TMP",
            "no price variants",
        ),
        ("stream feed_gaps --data TMP --store TMP", "no table minute_bars"),
        ("stream positions --data DATA --store TMP --roster DATA", "takes a roster"),
        ("compact --store TMP", "no store"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, message):
    assert run(command) == 1
    assert message in capsys.readouterr().err
