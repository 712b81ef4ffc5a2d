"""Tests for comparing results and training logs in experiment folders, using synthetic files."""

import pytest
from pytest import approx

from tests.builders import collect_column, collect_tuples
from tickloom.errors import DataError
from tickloom.jobs.experiments import compare_runs, compare_training
from tickloom.jobs.reports import read_report
from tickloom.operators.run_results import select_result_files, derive_run_labels
from tickloom.sources.experiments import scan_experiment_folders, filter_by_roots
from tickloom.sources.tables import LandingZone

CURVE_CSV = "date,account_value\n2026-01-02,100\nsoon,110\n"
TRAINING_LOG_CSV = "train/loss,time/total_timesteps\n,1\n2,2\n,3\n4,4\n9,5\n"
FILES = {
    "p/exp/base/results/results.csv": CURVE_CSV,
    "p/exp/loose/results.csv": CURVE_CSV,
    "q/exp/base/results/results.csv": "account_value,date\n50,2026-01-02\n25,2026-01-05\n",
    "q/exp/é 1+1%/results/results.csv": "date,value\n2026-01-02,1\n",
    "flat/old/results.csv": CURVE_CSV,
    "flat/export.csv": CURVE_CSV,
    "p/exp/base/results/ppo/progress.csv": TRAINING_LOG_CSV,
    "r[1]/base/results/results.csv": CURVE_CSV,
    "r[1]/_old/results/results.csv": CURVE_CSV,
    "r[1]/_old/results/_ppo/progress.csv": TRAINING_LOG_CSV,
    "r[1]/a/.b/blank/results/results.csv": "",
}


@pytest.fixture
def scan(spark, tmp_path):
    for path, content in FILES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    return lambda *roots: scan_experiment_folders(
        spark, [str(tmp_path / root) for root in roots]
    )


def test_layout_is_detected_per_root(scan):
    labels = derive_run_labels(select_result_files(scan("p", "q", "q/exp", "flat")))
    assert collect_column(labels, "label") == [
        "old",
        "p/exp/base",
        "q/exp/base",
        "é 1+1%",
    ]


def test_accepts_file_path_as_root(scan, tmp_path):
    curves = compare_runs(scan("flat/export.csv"), str(tmp_path / "out"))
    assert collect_column(curves, "cum_return_pct") == approx([0, 10])
    assert collect_column(curves, "date", "step")[1] is None


def test_comparison_reports_skipped_files_and_empty_roots(
    spark, scan, tmp_path, caplog
):
    output = str(tmp_path / "out")
    missing_root = str(tmp_path / "missing")
    compare_runs(
        scan("p", "q", "missing"), output, ["one", "two", "three"], roots=[missing_root]
    )
    assert missing_root in caplog.text
    assert "é 1+1%" in read_report(spark, output, "skipped_files").first().path
    summary = read_report(spark, output, "run_summary")
    assert collect_tuples(summary, "label", "max_drawdown_pct") == [
        ("one", "0.0"),
        ("two", "-50.0"),
    ]


def test_scan_includes_special_directory_names_and_empty_files(scan):
    files = scan("r[1]")
    assert collect_column(derive_run_labels(select_result_files(files)), "label") == [
        "_old",
        "base",
        "blank",
    ]
    assert collect_column(
        files.filter("path LIKE '%/_old/%/progress.csv'"), "content"
    ) == [TRAINING_LOG_CSV]


@pytest.mark.parametrize("job", [compare_runs, compare_training])
def test_reports_all_empty_roots(spark, scan, tmp_path, caplog, job):
    output = str(tmp_path / "out")
    empty_roots = [f"nowhere/{i:02d}" for i in range(30)]
    job(scan("p"), output, roots=empty_roots)
    assert (
        collect_column(read_report(spark, output, "barren_roots"), "root")
        == empty_roots
    )
    assert "30 roots" in caplog.text


def test_smoothing_window_excludes_missing_values(scan, tmp_path):
    curves = compare_training(scan("p"), str(tmp_path / "out"), smoothing=2)
    assert collect_tuples(curves, "timesteps", "smoothed") == [(2, 2), (4, 3), (5, 6.5)]
    assert set(collect_column(curves, "label")) == {"base/ppo"}


@pytest.mark.parametrize(
    ("job", "root", "options", "message"),
    [
        (compare_runs, "missing", {}, "no result file"),
        (compare_runs, "q", {"labels": ["one"]}, "1 labels for 2 files"),
        (compare_training, "q", {}, "no training log"),
        (compare_training, "p", {"metrics": ["train/other"]}, "no log has any"),
        (compare_training, "p", {"labels": ["one", "two"]}, "2 labels for 1 files"),
    ],
)
def test_invalid_comparison_inputs_raise_data_error(
    scan, tmp_path, job, root, options, message
):
    with pytest.raises(DataError, match=message):
        job(scan(root), str(tmp_path / "out"), **options)


def test_root_filter_matches_whole_path_segments(spark, awkward_dir):
    files = filter_by_roots(
        LandingZone(spark, awkward_dir).table("run_files"), ["q/exp/e0/", "q/ex"]
    )
    assert collect_column(select_result_files(files), "path") == [
        "q/exp/e0/results.csv"
    ]
