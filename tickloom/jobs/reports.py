"""Job reports, stored as CSV tables in the job output because they scale with basket or run count."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.filesystem import Folder
from tickloom.session import run_concurrently
from tickloom.sources.csv_files import READ_OPTIONS, write_csv

REPORTS_DIR = "reports"


def write_reports(output: str, **reports: DataFrame) -> None:
    """Write one or more DataFrames to `<output>/reports/<name>` concurrently."""
    writes = (
        partial(write_csv, df, f"{output}/{REPORTS_DIR}/{name}")
        for name, df in reports.items()
    )
    run_concurrently(next(iter(reports.values())).sparkSession, *writes)


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a report with all columns as strings."""
    return spark.read.options(**READ_OPTIONS).csv(
        f"{output}/{REPORTS_DIR}/{name}", multiLine=True
    )


def show_reports(spark: SparkSession, output: str) -> None:
    """Print the first rows of each of a job's reports."""
    for name in Folder(spark, f"{output}/{REPORTS_DIR}").names():
        print(f"{output}/{REPORTS_DIR}/{name}")
        read_report(spark, output, name).show(truncate=60)
