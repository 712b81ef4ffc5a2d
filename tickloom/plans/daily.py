"""Queries over daily bars, from single indicators to the agents' observation vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.config import DAILY_FIELDS, Period
from tickloom.jobs import bar_dataset, daily_dataset, dataset_checks, observations
from tickloom.models import forecasts
from tickloom.operators.daily import (
    TICKER_DAYS,
    filter_to_member_tickers,
    join_member_rows,
)
from tickloom.operators.indicators import add_indicators, has_prices
from tickloom.operators.ordering import head_tail
from tickloom.operators.reshape import pivot_panel, unpivot_panel
from tickloom.operators.smoothing import smooth_closes
from tickloom.operators.turbulence import turbulence
from tickloom.sources.csv_files import ROW_INDEX, read_panel_csv, write_table_csv
from tickloom.sources.tables import LandingZone
from tickloom.workspace import (
    materialize,
    trigger_spark_cleanup,
    scratch_folder,
    scratch_scope,
)


def read_daily_bars(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Read daily bars with vendor corrections applied and a weekday column added."""
    return LandingZone(spark, data_dir).daily_bars(tickers, period)


def compute_daily_moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30- and 60-day moving averages and 20-day Bollinger bands."""
    return _compute_indicators(
        spark, data_dir, "close_30_sma", "close_60_sma", "boll_ub", "boll_lb"
    )


def compute_daily_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's MACD: the 12-day EMA minus the 26-day EMA of its closing prices."""
    return _compute_indicators(spark, data_dir, "macd")


def compute_daily_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day relative strength index."""
    return _compute_indicators(spark, data_dir, "rsi_30")


def compute_daily_cci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day commodity channel index."""
    return _compute_indicators(spark, data_dir, "cci_30")


def compute_daily_dx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day directional movement index."""
    return _compute_indicators(spark, data_dir, "dx_30")


def daily_turbulence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turbulence index of each basket's daily returns with a one-year lookback."""
    landing = LandingZone(spark, data_dir)
    members = landing.members()
    closes = filter_to_member_tickers(members, landing.daily_bars()).select(
        "tic", "date", "close"
    )
    return turbulence(members, materialize(closes))


def unlagged_smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling min, max, mean and EMA of closing prices, including the current day."""
    closes = read_daily_bars(spark, data_dir).select("date", "tic", "close")
    return smooth_closes(closes, TICKER_DAYS).drop("close")


def unpivot_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot and then unpivot each basket's daily bars, adding a row for every missing entry."""
    landing = LandingZone(spark, data_dir)
    basket_bars = join_member_rows(landing.members(), landing.daily_bars())
    wide_panel = materialize(
        pivot_panel(basket_bars, ["basket_id"], "date", DAILY_FIELDS)
    )
    return unpivot_panel(wide_panel, DAILY_FIELDS)


def daily_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five daily rows of each basket."""
    landing = LandingZone(spark, data_dir)
    # A basket's head and tail rows are a subset of its members', so only those need to be joined.
    boundary_bars = head_tail(landing.daily_bars(), ["tic"], ["date"]).select(
        "date", "tic", *DAILY_FIELDS
    )
    basket_bars = join_member_rows(landing.members(), boundary_bars.distinct()).select(
        "basket_id", *boundary_bars.columns
    )
    return head_tail(basket_bars, ["basket_id"], ["date", "tic"])


def round_trip_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export daily bars to a sorted, indexed CSV and read them back."""
    daily_bars = read_daily_bars(spark, data_dir)
    path = f"{scratch_folder(spark, 'export')}/daily_bars"
    write_table_csv(daily_bars, path, ["date", "tic"], index=True)
    exported_bars = read_panel_csv(
        spark, path, f"{ROW_INDEX} bigint, {daily_bars.schema.toDDL()}"
    )
    return exported_bars.select("date", "tic", ROW_INDEX, *daily_bars.columns[2:])


def build_daily_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each basket's dense daily panel with indicators, volatility index and turbulence."""
    folder = scratch_folder(spark, "daily-dataset")
    return daily_dataset.build_daily_dataset(
        LandingZone(spark, data_dir), folder, gzip=True
    )


def build_price_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four variants of the daily panel with lagged, smoothed closing prices."""
    return _write_panels(spark, data_dir, scratch_folder(spark, "price-variants"))


def prepare_daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training vectors from raw and smoothed prices, and trading vectors from raw prices."""
    folder = scratch_folder(spark, "daily-observations")
    _write_panels(spark, data_dir, folder)
    trigger_spark_cleanup(spark)
    panel_path = f"{folder}/{daily_dataset.DATASET}"
    variants_path = f"{folder}/{daily_dataset.VARIANT_DATASETS}"
    return observations.prepare_daily_observations(
        spark, panel_path, variants_path, folder
    )


def check_training_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each basket's written datasets for training and trading, with failure reasons."""
    landing = LandingZone(spark, data_dir)
    folder = scratch_folder(spark, "dataset-checks")
    # Run the jobs sequentially so that their temporary files are never on disk at the same time.
    with scratch_scope():
        bar_dataset.build_bar_dataset(
            landing, scratch_folder(spark, "chunks"), folder, gzip=True
        )
    trigger_spark_cleanup(spark)
    _write_panels(spark, data_dir, folder)
    trigger_spark_cleanup(spark)
    names = bar_dataset.DATASET, daily_dataset.DATASET, daily_dataset.VARIANT_DATASETS
    dataset_paths = (f"{folder}/{name}" for name in names)
    return dataset_checks.check_training_datasets(landing, *dataset_paths, folder)


def predict_next_day_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each ticker closes higher on its next trading day."""
    daily_bars = read_daily_bars(spark, data_dir)
    return forecasts.fit_next_day_direction_model(
        daily_bars, scratch_folder(spark, "model")
    )


def _compute_indicators(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    priced_bars = read_daily_bars(spark, data_dir).filter(has_prices())
    return add_indicators(priced_bars, TICKER_DAYS, names).select("date", "tic", *names)


def _write_panels(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    daily_dataset.build_daily_dataset(LandingZone(spark, data_dir), folder, gzip=True)
    trigger_spark_cleanup(spark)
    panel_path = f"{folder}/{daily_dataset.DATASET}"
    return daily_dataset.build_price_variants(spark, panel_path, folder, gzip=True)
