"""Queries over the result files and training logs in experiment folders."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.config import TRADING_DAYS_PER_YEAR
from tickloom.functions.numeric import is_positive
from tickloom.jobs import experiments
from tickloom.operators import performance, run_results, training_logs
from tickloom.operators.file_audit import audit_files
from tickloom.operators.run_results import (
    FILE_STEPS,
    require_files,
    select_result_files,
)
from tickloom.operators.training_logs import select_log_files, parse_logs
from tickloom.sources.tables import LandingZone
from tickloom.workspace import scratch_folder


def read_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read equity curves from all result files, parsing each file with its own header."""
    result_files = experiments.find_results(
        _read_run_files(spark, data_dir), scratch_folder(spark, "results")
    )
    return run_results.parse_results(result_files)


def build_run_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the shortest unique folder label for each result file."""
    return run_results.derive_run_labels(
        select_result_files(_read_run_files(spark, data_dir))
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the length, final return and maximum drawdown of each result file."""
    labeled_summaries = _summarize_runs(spark, data_dir).join(
        build_run_labels(spark, data_dir), "path"
    )
    return labeled_summaries.select(*experiments.SUMMARY_COLUMNS)


def run_performance(
    spark: SparkSession, data_dir: str, periods_per_year: float = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Compute return, volatility and Sharpe ratio per result file from positive account values."""
    curves = _load_equity_curves(spark, data_dir).filter(is_positive("account_value"))
    return performance.compute_performance_stats(curves, FILE_STEPS, periods_per_year)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled return and drawdown curves for all result files, by date and by progress."""
    return experiments.compare_runs(
        _read_run_files(spark, data_dir), scratch_folder(spark, "runs")
    )


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every drawdown episode in the equity curves, with its depth and end point."""
    return performance.find_drawdown_episodes(
        _load_equity_curves(spark, data_dir), FILE_STEPS
    )


def read_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metric values from all training logs into one long-format table."""
    return parse_logs(
        require_files(
            select_log_files(_read_run_files(spark, data_dir)), "training log"
        )
    )


def training_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled, smoothed series of the default training metrics."""
    return experiments.compare_training(
        _read_run_files(spark, data_dir), scratch_folder(spark, "training")
    )


def training_metric_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics across all runs per agent type, metric and timestep."""
    return training_logs.compute_metric_bands(
        parse_logs(select_log_files(_read_run_files(spark, data_dir)))
    )


def training_versus_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each agent's final training metrics to its experiment's backtest result."""
    logs = select_log_files(_read_run_files(spark, data_dir))
    return training_logs.training_versus_backtest(
        logs, _summarize_runs(spark, data_dir)
    )


def run_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which experiment files the comparisons use and why the others are skipped."""
    return audit_files(_read_run_files(spark, data_dir))


def _read_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return LandingZone(spark, data_dir).table("run_files")


def _load_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_results.parse_results(
        select_result_files(_read_run_files(spark, data_dir))
    )


def _summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    curve_metrics = performance.with_curve_metrics(
        _load_equity_curves(spark, data_dir), FILE_STEPS
    )
    return performance.run_summary(curve_metrics, FILE_STEPS.keys)
