"""Queries that build and analyze the bar dataset."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.config import BAR_FEATURES, INDICATORS
from tickloom.jobs import bar_dataset, observations
from tickloom.models import forecasts, regimes
from tickloom.operators import bar_studies
from tickloom.operators.audits import dataset_profile
from tickloom.operators.observations import with_split
from tickloom.sources.tables import LandingZone
from tickloom.workspace import (
    materialize,
    trigger_spark_cleanup,
    scratch_folder,
    scratch_scope,
)

# Price levels and time features inherently shift between periods, so drift checks exclude them.
DRIFT_FEATURES = (
    "macd",
    "rsi_30",
    "cci_30",
    "dx_30",
    "duration",
    "avg_tick_size",
    "hhi",
    "cs_vol",
    "agg_imbalance",
)


def build_bar_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each basket's equal-value bars with indicators, microstructure and time features."""
    landing = LandingZone(spark, data_dir)
    folder = scratch_folder(spark, "bar-dataset")
    return bar_dataset.build_bar_dataset(landing, f"{folder}/store", folder, gzip=True)


def profile_bar_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, date range and remaining nulls of each requested basket's dataset."""
    requested_baskets = (
        LandingZone(spark, data_dir).table("baskets").select("basket_id")
    )
    return dataset_profile(
        materialize(_build_bar_dataset(spark, data_dir)), requested_baskets
    )


def prepare_bar_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar dataset and convert it to observation vectors for training and trading."""
    landing = LandingZone(spark, data_dir)
    folder = scratch_folder(spark, "bar-observations")
    with scratch_scope():
        bar_dataset.build_bar_dataset(
            landing, scratch_folder(spark, "chunks"), folder, gzip=True
        )
    trigger_spark_cleanup(spark)
    return observations.prepare_bar_observations(
        spark, f"{folder}/{bar_dataset.DATASET}", folder
    )


def feature_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar feature's correlation with the next bar's return, per basket."""
    features = (*INDICATORS, *BAR_FEATURES)
    return bar_studies.compute_feature_return_correlations(
        _build_bar_dataset(spark, data_dir), features
    )


def estimate_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the bar features for the training and trading periods."""
    return bar_studies.compute_feature_drift(
        with_split(_build_bar_dataset(spark, data_dir)), DRIFT_FEATURES
    )


def predict_next_bar_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next bar's return, with and without the bar features."""
    folder = scratch_folder(spark, "model")
    return forecasts.fit_next_bar_return_model(
        _build_bar_dataset(spark, data_dir), folder
    )


def bar_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar to one of four market regimes."""
    return regimes.assign_bar_regimes(
        _build_bar_dataset(spark, data_dir), scratch_folder(spark, "model")
    )


def _build_bar_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_dataset.compute_bar_dataset(LandingZone(spark, data_dir))
