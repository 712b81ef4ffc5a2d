"""Compute performance metrics for each backtest from its executed trades."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, substring_index, when

from tickloom.config import TRADING_DAYS_PER_YEAR
from tickloom.functions.text import get_path_segment
from tickloom.jobs.experiments import compare_runs
from tickloom.jobs.reports import write_reports
from tickloom.operators.performance import compute_performance_stats
from tickloom.operators.portfolio import (
    ACCEPTED,
    RUN_STEPS,
    compute_portfolio_value,
    build_run_calendars,
    validate_trades,
)
from tickloom.operators.risk import compute_risk_profile
from tickloom.session import run_concurrently
from tickloom.sources.csv_files import write_csv, write_table_csv
from tickloom.sources.experiments import scan_experiment_folders
from tickloom.sources.result_files import write_result_files
from tickloom.sources.tables import LandingZone
from tickloom.workspace import materialize

EXPERIMENTS_DIR = "experiments"
# Pattern for safe directory names, and the fallback for experiment names that do not match it.
FOLDER_NAME = r"\A[A-Za-z0-9_-]{1,255}\z"
UNNAMED = "unnamed"


class Ledger(NamedTuple):
    """Input DataFrames for the portfolio operators, in positional argument order."""

    screened: DataFrame
    calendars: DataFrame
    daily: DataFrame


def read_ledger(landing: LandingZone) -> Ledger:
    """Load the validated trades, trading calendars and daily prices for all backtests."""
    backtests_df = landing.table("backtests")
    members_df = landing.members()
    daily_df = landing.daily_bars()
    trades_df = validate_trades(
        landing.table("executed_trades"), backtests_df, members_df, daily_df
    )
    return Ledger(
        trades_df, build_run_calendars(backtests_df, members_df, daily_df), daily_df
    )


def quarantine_rejected_trades(trades_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the trades that cannot be booked to `<output>/rejected_trades`; return all trades."""
    trades_df = materialize(trades_df)
    rejected_df = trades_df.filter(col("status") != ACCEPTED).drop(
        "price", "fee", "cash_flow"
    )
    write_csv(
        rejected_df.withColumnRenamed("status", "reason"),
        f"{output_dir}/rejected_trades",
    )
    return trades_df


def report_backtests(
    landing: LandingZone,
    output_dir: str,
    periods_per_year: float = TRADING_DAYS_PER_YEAR,
    risk_free_rate: float = 0.0,
) -> DataFrame:
    """Write all equity curves to `<output>/equity_curves`, and report and return their scores.

    Each curve also becomes a result file under `<output>/experiments`, ready for `compare_runs`.
    """
    ledger = read_ledger(landing)
    ledger = ledger._replace(
        screened=quarantine_rejected_trades(ledger.screened, output_dir)
    )
    curves_df = materialize(
        compute_portfolio_value(*ledger).select(
            "run_id", "step", "date", "account_value"
        )
    )
    stats_df = compute_performance_stats(
        curves_df, RUN_STEPS, periods_per_year, risk_free_rate
    )
    report_df = (
        landing.table("backtests").select("run_id", "exp_name").join(stats_df, "run_id")
    )
    risk_df = compute_risk_profile(curves_df, RUN_STEPS, periods_per_year)
    run_concurrently(
        landing.spark,
        lambda: write_table_csv(
            curves_df.drop("step"), f"{output_dir}/equity_curves", ["run_id", "date"]
        ),
        lambda: write_reports(output_dir, performance=report_df, risk=risk_df),
        lambda: _publish_result_files(landing, curves_df, output_dir),
    )
    return report_df


def publish_backtests(
    landing: LandingZone, publish_dir: str, output_dir: str
) -> DataFrame:
    """Write `<folder>/experiments/<run>/<name>/results/results.csv` for every run with a step.

    Publishing again replaces those files. They are then found and compared like any others, into
    the new folder `output`, and returned as they were read, with each run's id and name.
    """
    _publish_result_files(
        landing, compute_portfolio_value(*read_ledger(landing)), publish_dir
    )
    scanned_df = scan_experiment_folders(
        landing.spark, [f"{publish_dir}/{EXPERIMENTS_DIR}"]
    )
    files_df = materialize(
        scanned_df.withColumn("path", substring_index("path", "/", -5))
    )
    curves_df = compare_runs(files_df, output_dir)
    return (
        curves_df.withColumn("run_id", get_path_segment("path", 2).try_cast("long"))
        .join(landing.table("backtests"), "run_id")
        .select("run_id", "step", "exp_name", *curves_df.drop("step").columns)
    )


def _publish_result_files(
    landing: LandingZone, curves_df: DataFrame, publish_dir: str
) -> None:
    safe_name = when(col("exp_name").rlike(FOLDER_NAME), col("exp_name")).otherwise(
        UNNAMED
    )
    named_curves_df = curves_df.join(
        landing.table("backtests").select("run_id", "exp_name"), "run_id"
    )
    write_result_files(
        named_curves_df,
        f"{publish_dir}/{EXPERIMENTS_DIR}",
        concat_ws("/", "run_id", safe_name),
    )
