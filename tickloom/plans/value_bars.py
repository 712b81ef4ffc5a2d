"""Queries that build value bars and their features, one pipeline stage at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tickloom.config import INDICATORS, SIZE_FIELDS
from tickloom.operators import bar_cuts, bar_studies, bars, resetting_bars
from tickloom.operators.align import fill_prices, build_minute_runs
from tickloom.operators.bars import (
    BAR_KEY,
    OHLC_COLUMNS,
    TIME_EMBEDDING_COLUMNS,
    TICKER_BAR_KEY,
    TICKER_BARS,
    TIME_COLUMNS,
)
from tickloom.operators.indicators import add_indicators
from tickloom.operators.minutes import MINUTE_KEY
from tickloom.sources.tables import LandingZone
from tickloom.workspace import checkpoint_dataframe, materialize

# From one bar a day to one every five minutes.
SWEPT_BARS_PER_DAY = (1, 5, 10, 30, 78)


def bar_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traded value threshold that yields each basket's target bars per day."""
    landing = LandingZone(spark, data_dir)
    dollar_volume = bar_cuts.compute_sparse_dollar_volume(_load_filled_minutes(landing))
    return _cast_money_to_double(
        bar_cuts.compute_bar_threshold(dollar_volume, landing.bar_targets())
    )


def assign_bar_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid minute's traded value, basket running total and assigned bar ID."""
    minutes = _assign_bar_ids(LandingZone(spark, data_dir))
    return _cast_money_to_double(
        minutes.select(
            "basket_id", "timestamp", "traded_value", "running_value", "bar_id"
        )
    )


def bar_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate OHLCV, VWAP and mean trade size per ticker and bar."""
    return _build_ticker_bars(LandingZone(spark, data_dir)).select(
        *TICKER_BAR_KEY,
        *TIME_COLUMNS,
        *OHLC_COLUMNS,
        *SIZE_FIELDS,
        "vwap",
        "avg_tick_size"
    )


def participation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker-minute's share of its bar's traded value."""
    return bars.participation_rate(
        _build_bar_cells(LandingZone(spark, data_dir))
    ).select(*MINUTE_KEY, "bar_id", "dollar_vol", "participation_rate")


def bar_microstructure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trading concentration, return dispersion and price pressure."""
    return bars.compute_bar_microstructure(
        _build_ticker_bars(LandingZone(spark, data_dir))
    )


def compute_bar_time_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's step, date string, and time-of-day and day-of-week embeddings."""
    bar_times = bars.compute_bar_times(
        bars.compute_bar_spans(_assign_bar_ids(LandingZone(spark, data_dir)))
    )
    return bars.with_time_embeddings(bar_times).select(
        *BAR_KEY, "step", "date", *TIME_EMBEDDING_COLUMNS
    )


def compute_bar_indicators(
    spark: SparkSession, data_dir: str, names: Sequence[str] = INDICATORS
) -> DataFrame:
    """Compute the indicators in `names` on each ticker's bars."""
    ticker_bars = _build_ticker_bars(LandingZone(spark, data_dir))
    return add_indicators(ticker_bars, TICKER_BARS, names).select(
        *TICKER_BAR_KEY, *names
    )


def market_wide_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build value bars with boundaries shared across all downloaded tickers."""
    return _cast_money_to_double(
        bars.market_wide_bars(LandingZone(spark, data_dir).session_downloads())
    )


def bars_per_day_sweep(
    spark: SparkSession, data_dir: str, candidates: Sequence[int] = SWEPT_BARS_PER_DAY
) -> DataFrame:
    """Compute each basket's bar count and duration for each candidate frequency."""
    landing = LandingZone(spark, data_dir)
    return bar_cuts.sweep_bars_per_day(
        _load_filled_minutes(landing), landing.table("baskets"), candidates
    )


def resetting_value_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars with the same thresholds, discarding excess value instead of carrying it over."""
    return _cast_money_to_double(
        resetting_bars.build_resetting_value_bars(
            _assign_bar_ids(LandingZone(spark, data_dir))
        )
    )


def value_versus_clock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticker's return dispersion, skewness and kurtosis on value and time bars."""
    return bar_studies.value_versus_clock_returns(
        _build_bar_cells(LandingZone(spark, data_dir))
    )


def _load_filled_minutes(landing: LandingZone) -> DataFrame:
    return fill_prices(landing.session_minutes())


def _assign_bar_ids(landing: LandingZone) -> DataFrame:
    return bar_cuts.cut_bars(_load_filled_minutes(landing), landing.bar_targets())


def _build_bar_cells(landing: LandingZone) -> DataFrame:
    minute_runs = checkpoint_dataframe(
        build_minute_runs(materialize(landing.session_minutes()))
    )
    bar_spans = bars.compute_bar_spans(
        bar_cuts.cut_bars(minute_runs, landing.bar_targets())
    )
    return bars.expand_runs_with_bar_ids(minute_runs, materialize(bar_spans))


def _build_ticker_bars(landing: LandingZone) -> DataFrame:
    return bars.bar_ohlcv(_build_bar_cells(landing))


def _cast_money_to_double(df: DataFrame) -> DataFrame:
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
