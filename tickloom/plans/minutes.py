"""Queries over dataset requests and minute bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.config import INDICATORS, MINUTE_FIELDS
from tickloom.functions.series import SeriesSpec
from tickloom.operators import align, audits, bars, chunks, requests
from tickloom.operators.indicators import add_indicators
from tickloom.operators.minutes import MINUTE_KEY
from tickloom.operators.reshape import pivot_panel
from tickloom.sources.tables import LandingZone

# Smoothed movement decays during inactivity. Below this floor, RSI and DX reflect only stale data.
MINUTE_NOISE_FLOOR = 1e-9


def month_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly chunks in which each basket's minute bars are downloaded and cached."""
    return requests.split_into_month_chunks(
        LandingZone(spark, data_dir).table("baskets")
    )


def build_ticker_universes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's sorted tickers and the cache key for its chunks."""
    return requests.summarize_ticker_universes(
        LandingZone(spark, data_dir).table("basket_members")
    )


def read_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each basket's requested minute bars in UTC, deduplicated to the earliest download."""
    return LandingZone(spark, data_dir).minute_bars()


def session_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested minute bars from 09:30 to 16:00, in New York time."""
    return LandingZone(spark, data_dir).session_minutes()


def session_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each basket's alignment grid: all 391 session minutes of every day it has data for."""
    return align.build_session_grid(session_minutes(spark, data_dir))


def synchronize_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled panel with one row per basket, ticker and grid minute."""
    return LandingZone(spark, data_dir).minute_panel()


def audit_minute_nulls(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Audit nulls filled by alignment per member and field. If `strict`, fail on unfillable ones."""
    landing = LandingZone(spark, data_dir)
    return audits.null_audit(
        landing.session_minutes(), landing.members(), strict=strict
    )


def find_rejected_minute_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers and fields that would fail a chunk's ingestion and need refetching."""
    landing = LandingZone(spark, data_dir)
    chunk_minutes = chunks.select_chunk_minutes(
        landing.table("minute_bars"), landing.members(), landing.chunks()
    )
    return chunks.find_unfillable_fields(chunk_minutes).drop("universe_key")


def compute_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded value, trade size, return and price pressure for each aligned minute."""
    return bars.with_minute_measures(synchronize_minutes(spark, data_dir)).drop(
        *MINUTE_FIELDS, "observed"
    )


def minute_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators on aligned minutes, the time-bar counterpart of value bar indicators."""
    series_spec = SeriesSpec(("basket_id", "tic"), "timestamp")
    panel = synchronize_minutes(spark, data_dir)
    return add_indicators(panel, series_spec, noise_floor=MINUTE_NOISE_FLOOR).select(
        *MINUTE_KEY, *INDICATORS
    )


def pivot_minute_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot session minutes to wide format, with one array element per field and ticker."""
    return pivot_panel(
        session_minutes(spark, data_dir), align.BASKET_KEY, "timestamp", MINUTE_FIELDS
    )


def reconcile_minute_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars by day and reconcile them against the vendor's daily bars."""
    landing = LandingZone(spark, data_dir)
    return audits.reconcile_minute_daily(
        landing.session_minutes(), landing.daily_bars()
    )


def refetch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate, refetched and revised minute bars dropped when merging downloads."""
    return audits.refetch_conflicts(LandingZone(spark, data_dir).table("minute_bars"))


def estimate_minute_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute traded value quantiles by symbol to detect illiquidity and spikes."""
    return audits.minute_value_quantiles(
        LandingZone(spark, data_dir).table("minute_bars")
    )


def estimate_download_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw row count and approximate distinct minute count per month."""
    return audits.download_profile(LandingZone(spark, data_dir).table("minute_bars"))
