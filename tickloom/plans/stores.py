"""Queries that populate and update stores.

They replay the landing zone's history in chronological batches to show how scheduled incremental
loads handle each chunk, bar or row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.config import SIZE_FIELDS, TRADE_PERIOD, TRAIN_PERIOD
from tickloom.functions.market_time import timestamp_literal
from tickloom.jobs import daily_upsert
from tickloom.jobs.bar_append import append_bars, read_bars
from tickloom.jobs.minute_ingest import MinuteIngest, ingest_minutes
from tickloom.operators.bars import OHLC_COLUMNS, TICKER_BAR_KEY, TIME_COLUMNS
from tickloom.sources.store import Store
from tickloom.sources.tables import LandingZone
from tickloom.workspace import scratch_folder


def ingest_minute_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new chunk store and return its aligned minutes, gap-filled within each chunk."""
    folder = scratch_folder(spark, "chunks")
    return ingest_minutes(LandingZone(spark, data_dir), f"{folder}/store", folder)


def resume_minute_ingest(
    spark: SparkSession, data_dir: str, stopped_at: str = "2026-03-01"
) -> DataFrame:
    """Ingest chunks starting before `stopped_at`, then resume and return the resumed run's log."""
    landing = LandingZone(spark, data_dir)
    store_path = scratch_folder(spark, "chunks")
    initial_chunks = landing.chunks().filter(col("chunk_start") < stopped_at)
    MinuteIngest(landing, store_path, initial_chunks).run()
    return MinuteIngest(landing, store_path).run().log.drop("universe_key")


def refresh_stale_chunks(
    spark: SparkSession, data_dir: str, built_at: str = TRADE_PERIOD.start
) -> DataFrame:
    """Build a chunk store as of `built_at`, refresh it with later data and return the log."""
    ingest = MinuteIngest(LandingZone(spark, data_dir), scratch_folder(spark, "chunks"))
    ingest.run(fetched_before=built_at)
    return ingest.refresh(since=built_at).log.drop("universe_key")


def append_value_bars(
    spark: SparkSession, data_dir: str, frozen_at: str = TRADE_PERIOD.start
) -> DataFrame:
    """Build a bar table with thresholds fixed at `frozen_at`, then append all later sessions."""
    landing = LandingZone(spark, data_dir)
    store = Store(spark, scratch_folder(spark, "bars"))
    panel = landing.minute_panel(reused=True)
    cutoff = timestamp_literal(frozen_at)
    append_bars(store, panel.filter(col("timestamp") < cutoff), landing.bar_targets())
    append_bars(store, panel.filter(col("timestamp") >= cutoff))
    status = (
        when(col("end_time") < cutoff, "kept")
        .when(col("start_time") >= cutoff, "inserted")
        .otherwise("extended")
    )
    value_cols = (*TIME_COLUMNS, *OHLC_COLUMNS, *SIZE_FIELDS, "vwap")
    return read_bars(store).select(
        *TICKER_BAR_KEY, "threshold", status.alias("status"), *value_cols
    )


def upsert_daily_bars(
    spark: SparkSession,
    data_dir: str,
    load_times: Sequence[str] = (TRAIN_PERIOD.start, TRADE_PERIOD.start),
) -> DataFrame:
    """Upsert daily bars incrementally at each of `load_times`, then upsert the remaining rows."""
    store = Store(spark, scratch_folder(spark, "daily-bars"))
    pending_bars = LandingZone(spark, data_dir).table("daily_bars")
    for load_time in sorted(load_times):
        is_in_batch = col("fetched_at") < timestamp_literal(load_time)
        daily_upsert.upsert_daily_bars(store, pending_bars.filter(is_in_batch))
        pending_bars = pending_bars.filter(~is_in_batch)
    return daily_upsert.upsert_daily_bars(store, pending_bars)
