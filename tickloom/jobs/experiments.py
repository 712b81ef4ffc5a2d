"""Compare experiments by their backtest results and their training logs.

Both jobs take a DataFrame of files from `tickloom.sources.experiments` and write series that are
ready to plot.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tickloom.jobs.reports import REPORTS_DIR, write_reports
from tickloom.operators import run_results, training_logs
from tickloom.operators.performance import run_summary, with_curve_metrics
from tickloom.operators.run_results import (
    FILE_STEPS,
    assign_explicit_labels,
    require_files,
    with_root,
)
from tickloom.workspace import save

logger = logging.getLogger(__name__)

SUMMARY_COLUMNS = ("path", "label", "n_points", "final_return_pct", "max_drawdown_pct")


def find_results(files: DataFrame, output: str) -> DataFrame:
    """Return the result files and report those without values. Raises if none are found."""
    results = require_files(run_results.select_result_files(files), "result file")
    write_reports(output, skipped_files=run_results.find_files_without_values(results))
    return results


def compare_runs(
    files: DataFrame,
    output: str,
    labels: Sequence[str] | None = None,
    roots: Sequence[str] = (),
) -> DataFrame:
    """Write labelled return and drawdown curves to `<output>/run_curves`, plus a summary report.

    `roots` lists the searched paths, so that empty directories can also be reported.
    """
    _report_empty_roots(
        files, run_results.select_result_files(files), roots, "result file", output
    )
    results = find_results(files, output)
    run_labels = (
        run_results.derive_run_labels(results)
        if labels is None
        else assign_explicit_labels(results, labels)
    )
    points = with_curve_metrics(run_results.parse_results(results), FILE_STEPS)
    curves = save(
        points.join(run_labels, "path").select(
            "path", "step", "label", *points.columns[2:]
        ),
        f"{output}/run_curves",
    )
    summary = run_summary(curves, ("path", "label"))
    write_reports(output, run_summary=summary.select(*SUMMARY_COLUMNS))
    return curves


def compare_training(
    files: DataFrame,
    output: str,
    metrics: Sequence[str] = training_logs.DEFAULT_METRICS,
    smoothing: int = training_logs.SMOOTHING_WINDOW,
    labels: Sequence[str] | None = None,
    roots: Sequence[str] = (),
) -> DataFrame:
    """Write labelled, smoothed series of `metrics` to `<output>/training_curves`."""
    logs = training_logs.select_log_files(files)
    _report_empty_roots(files, logs, roots, "training log", output)
    training_logs.require_metrics(require_files(logs, "training log"), metrics)
    points = training_logs.smooth_metrics(
        training_logs.parse_logs(logs, metrics), smoothing
    )
    if labels is None:
        labelled = points.withColumn("label", training_logs.log_label())
    else:
        labelled = points.join(assign_explicit_labels(logs, labels), "path")
    curves = labelled.select(
        "path", "metric", "row_no", "label", "timesteps", "value", "smoothed"
    )
    return save(curves, f"{output}/training_curves")


def _report_empty_roots(
    files: DataFrame,
    matched_files: DataFrame,
    roots: Sequence[str],
    file_type: str,
    output: str,
) -> None:
    """Write a report and log a warning if any roots contain none of the `matched_files`."""
    folders = [root.rstrip("/") for root in roots if not root.endswith(".csv")]
    requested_roots = files.sparkSession.range(1).select(
        explode(lit(folders).cast("array<string>"))
    )
    searched_roots = with_root(files).select("root").union(requested_roots).distinct()
    empty_roots = searched_roots.join(
        matched_files.select("root").distinct(), "root", "left_anti"
    )
    count, example_root = empty_roots.agg(F.count("*"), F.min("root")).first()
    if count:
        write_reports(output, barren_roots=empty_roots)
        report_path = f"{output}/{REPORTS_DIR}/barren_roots"
        logger.warning(
            "no %s under %d roots, such as %s; see %s",
            file_type,
            count,
            example_root,
            report_path,
        )
