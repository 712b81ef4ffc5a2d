"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import LandingZone
from tickloom.streaming.base import TableStream
from tickloom.streaming.daily import SmoothedCloseStream
from tickloom.streaming.minutes import (
    BasketValueStream,
    FeedGapStream,
    SessionMinuteStream,
    ValueBarStream,
)
from tickloom.streaming.strategies import (
    DrawdownStream,
    PositionStream,
    SwitchDecisionStream,
)
from tickloom.streaming.training import TrainingStatusStream
from tickloom.workspace import scratch_folder


def stream_minute_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest incoming downloads into the cleaned session minutes table."""
    return _run_available_now(SessionMinuteStream, spark, data_dir)


def stream_basket_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's traded value and top ticker per minute."""
    return _run_available_now(BasketValueStream, spark, data_dir)


def stream_value_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build value bars with a threshold of ten million, updating them for late-arriving data."""
    return _run_available_now(ValueBarStream, spark, data_dir)


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed gaps of at least 15 minutes within a ticker's session."""
    return _run_available_now(FeedGapStream, spark, data_dir).drop("date")


def stream_smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's four smoothed prices for its next trading day."""
    return _run_available_now(SmoothedCloseStream, spark, data_dir).drop(
        "recent_closes"
    )


def stream_drawdown_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current return and drawdown of each running strategy."""
    return _run_available_now(DrawdownStream, spark, data_dir).drop(
        "first_value", "last_value", "peak"
    )


def stream_switch_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ensemble's rebalancing decisions as strategy updates arrive."""
    return _run_available_now(SwitchDecisionStream, spark, data_dir).drop("anchors")


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's open positions."""
    return _run_available_now(PositionStream, spark, data_dir)


def stream_training_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the final training metrics per agent type."""
    return _run_available_now(TrainingStatusStream, spark, data_dir)


def _run_available_now(
    job: type[TableStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(
        LandingZone(spark, data_dir), scratch_folder(spark, job.result.name)
    ).catch_up()
