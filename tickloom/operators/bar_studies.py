"""Diagnostic statistics for evaluating value bars and their features as training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_samp,
    explode,
    kurtosis,
    last,
    least,
    lit,
    log,
    max_by,
    skewness,
    stddev_samp,
    try_divide,
    when,
)

from tickloom.config import NEW_YORK_SESSION, TradingSession
from tickloom.functions.market_time import minute_of_session
from tickloom.functions.numeric import relative_change
from tickloom.functions.series import SeriesSpec
from tickloom.operators.audits import approx_quantiles
from tickloom.operators.bars import TICKER_BARS

# Ten clock bars per session, to match the default number of value bars.
CLOCK_BAR_MINUTES = 39

# A series is treated as constant if its standard deviation is below these tolerances.
_FLAT_FEATURE_TOLERANCE = 1e-6
_FLAT_RETURNS_TOLERANCE = 1e-9


def with_next_bar_return(dataset: DataFrame) -> DataFrame:
    """Add `target`, the ticker's next-bar return, which is null unless both closes are positive."""
    close = when(col("close") > 0, col("close"))
    return dataset.withColumn(
        "target", relative_change(TICKER_BARS.following(close), close)
    )


def compute_feature_return_correlations(
    dataset: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's Pearson correlation with the next-bar return, per basket."""
    unpivoted = with_next_bar_return(dataset).unpivot(
        ["basket_id", "target"], list(features), "feature", "value"
    )
    is_valid_pair = col("target").isNotNull() & col("value").isNotNull()
    stddevs = [
        stddev_samp(when(is_valid_pair, col(column))) for column in ("value", "target")
    ]
    is_defined = (count_if(is_valid_pair) >= 3) & (
        least(*stddevs) >= _FLAT_FEATURE_TOLERANCE
    )
    correlation = try_divide(covar_samp("value", "target"), stddevs[0] * stddevs[1])
    return unpivoted.groupBy("basket_id", "feature").agg(
        count_if(is_valid_pair).alias("n_pairs"),
        when(is_defined, correlation).alias("correlation"),
    )


def compute_feature_drift(
    split_dataset: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the non-null count and approximate quantiles of each feature per `split`."""
    unpivoted = split_dataset.unpivot("split", list(features), "feature", "value")
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("split", "feature")
        .agg(count("*").alias("n_values"), *approx_quantiles("value", (5, 50, 95)))
    )


def value_versus_clock_returns(
    panel: DataFrame,
    clock_minutes: int = CLOCK_BAR_MINUTES,
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Compute moments of each ticker's log returns, sampled at bar ends and at fixed intervals.

    `panel` must be aligned and have bar IDs. Its closes are filled, so a bar's close is that of
    its last minute and both samples can be computed in a single pass.
    """
    elapsed = minute_of_session("timestamp", session)
    is_clock_sample = (elapsed > 0) & (elapsed % clock_minutes == 0)
    sampling_methods = when(is_clock_sample, lit(["value", "clock"])).otherwise(
        lit(["value"])
    )
    clock_time = when(col("sampling") == "clock", col("timestamp")).alias("clock_time")
    series = SeriesSpec(("basket_id", "tic", "sampling"), "bar_id", "clock_time")
    closes = (
        panel.withColumn("sampling", explode(sampling_methods))
        .groupBy(*series.keys, "bar_id", clock_time)
        .agg(max_by(when(col("close") > 0, col("close")), "timestamp").alias("close"))
    )
    prev_close = last("close", ignorenulls=True).over(series.earlier)
    stddev = stddev_samp("log_return")
    return (
        closes.withColumn("log_return", log(col("close") / prev_close))
        .groupBy(*series.keys)
        .agg(
            count("log_return").alias("n_returns"),
            stddev.alias("std_return"),
            when(stddev >= _FLAT_RETURNS_TOLERANCE, skewness("log_return")).alias(
                "skewness"
            ),
            when(stddev >= _FLAT_RETURNS_TOLERANCE, kurtosis("log_return")).alias(
                "excess_kurtosis"
            ),
        )
    )
