"""Compute equity curve metrics and compare runs with each other and with a benchmark."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    lit,
    max_by,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from tickloom.config import TRADING_DAYS_PER_YEAR
from tickloom.functions.numeric import finite_or_null, is_positive, relative_change
from tickloom.functions.series import SeriesSpec
from tickloom.operators.daily import select_index_closes
from tickloom.operators.ordering import summarize_with_median, with_rank

MARKET_INDEX = "market"
TEST_PERIOD = ("start_date", "end_date")
TRAINING_SETTINGS = ("learning_rate", "ent_coef", "n_steps", "batch_size")

# Scores that are equal after rounding to this many decimals share a rank.
RANK_DECIMALS = 8
_RANK_METRICS = {
    "return_rank": "cumulative_return",
    "sharpe_rank": "sharpe",
    "drawdown_rank": "max_drawdown",
}


def with_curve_metrics(curves: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add `progress` (0 to 1), plus cumulative return and drawdown in percent, to each point."""
    return curves.withColumns(
        {
            "progress": series.progress(),
            "cum_return_pct": series.cumulative_return("account_value") * 100,
            "drawdown_pct": series.drawdown("account_value") * 100,
        }
    )


def run_summary(curve_metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the length, final metrics and maximum drawdown of each `with_curve_metrics` curve."""
    return curve_metrics.groupBy(*keys).agg(
        count("*").alias("n_points"),
        F.max("step").alias("last_step"),
        max_by("cum_return_pct", "step").alias("final_return_pct"),
        max_by("drawdown_pct", "step").alias("final_drawdown_pct"),
        F.min("drawdown_pct").alias("max_drawdown_pct"),
    )


def compute_performance_stats(
    curves: DataFrame,
    series: SeriesSpec,
    periods_per_year: float = TRADING_DAYS_PER_YEAR,
    risk_free_rate: float = 0.0,
) -> DataFrame:
    """Compute return, volatility, Sharpe ratio and drawdown per curve.

    Values are fractions, or null if undefined. `risk_free_rate` is an annual rate, divided evenly
    across the periods.
    """
    points = with_returns(curves, series)
    return points.groupBy(*series.keys).agg(
        *performance_aggregates(periods_per_year, risk_free_rate)
    )


def with_returns(curves: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add each point's step return (`ret`) and `drawdown`, as fractions."""
    return curves.withColumns(
        {
            "ret": series.step_return("account_value"),
            "drawdown": series.drawdown("account_value"),
        }
    )


def performance_aggregates(
    periods_per_year: float, risk_free_rate: float = 0.0
) -> list[Column]:
    """Return the `compute_performance_stats` aggregates for a curve from `with_returns`."""
    if periods_per_year <= 0:
        raise ValueError("a year must have a positive number of periods")
    final_value = max_by("account_value", "step")
    total_return = relative_change(final_value, min_by("account_value", "step"))
    annual_growth = F.pow(
        1 + total_return, try_divide(lit(periods_per_year), count("*") - 1)
    )
    excess_return = avg("ret") - risk_free_rate / periods_per_year
    annualization_factor = math.sqrt(periods_per_year)
    return [
        count("*").alias("n_steps"),
        final_value.alias("final_value"),
        total_return.alias("cumulative_return"),
        when(total_return >= -1, finite_or_null(annual_growth) - 1).alias(
            "annual_return"
        ),
        (annualization_factor * stddev_samp("ret")).alias("annual_volatility"),
        (annualization_factor * try_divide(excess_return, stddev_samp("ret"))).alias(
            "sharpe"
        ),
        F.min("drawdown").alias("max_drawdown"),
    ]


def find_drawdown_episodes(curves: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return each contiguous period below the running peak, ignoring non-positive values."""
    value = col("account_value")
    step = col("step")
    points = curves.filter(is_positive(value)).withColumns(
        {"peak": F.max(value).over(series.running), "next_step": series.following(step)}
    )
    latest_peak_step = F.max(when(value == col("peak"), step)).over(series.running)
    return (
        points.withColumn("peak_step", latest_peak_step)
        .filter(value < col("peak"))
        .groupBy(*series.keys, "peak_step")
        .agg(
            F.min(struct(value, step))["step"].alias("trough_step"),
            max_by("next_step", step).alias("recovery_step"),
            count("*").alias("n_points"),
            (relative_change(F.min(value), F.max("peak")) * 100).alias("depth_pct"),
        )
    )


def benchmark_comparison(
    curves: DataFrame,
    series: SeriesSpec,
    index_quotes: DataFrame,
    index_name: str = MARKET_INDEX,
    periods_per_year: float = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute excess return, beta and tracking error per curve, over dates with an index quote."""
    points = (
        curves.join(select_index_closes(index_quotes, index_name, "level"), "date")
        .filter(col("level") > 0)
        .withColumns(
            {
                "run": series.step_return("account_value"),
                "index": series.step_return("level"),
            }
        )
    )
    run_return, index_return = (
        relative_change(max_by(c, "step"), min_by(c, "step"))
        for c in ("account_value", "level")
    )
    index_variance = var_samp(when(col("run").isNotNull(), col("index")))
    active_return_stddev = stddev_samp(col("run") - col("index"))
    return points.groupBy(*series.keys).agg(
        count("*").alias("n_points"),
        run_return.alias("run_return"),
        index_return.alias("index_return"),
        (run_return - index_return).alias("excess_return"),
        try_divide(covar_samp("run", "index"), index_variance).alias("beta"),
        (math.sqrt(periods_per_year) * active_return_stddev).alias("tracking_error"),
    )


def build_leaderboard(stats: DataFrame, backtests: DataFrame) -> DataFrame:
    """Rank runs within each test period by their `compute_performance_stats` metrics."""
    scores = stats.join(backtests.select("run_id", *TEST_PERIOD), "run_id").unpivot(
        ["run_id", *TEST_PERIOD],
        [
            F.round(metric, RANK_DECIMALS).alias(name)
            for name, metric in _RANK_METRICS.items()
        ],
        "ranking",
        "score",
    )
    ranked = with_rank(scores, (*TEST_PERIOD, "ranking"), "score")
    rank_cols = (
        F.max(when(col("ranking") == name, col("rank"))).alias(name)
        for name in _RANK_METRICS
    )
    return ranked.groupBy("run_id", *TEST_PERIOD).agg(
        F.max("group_size").alias("n_runs"), *rank_cols
    )


def hyperparameter_summary(stats: DataFrame, backtests: DataFrame) -> DataFrame:
    """Aggregate `compute_performance_stats` output by test period and hyperparameter values."""
    hyperparameters = backtests.select(
        "run_id",
        *TEST_PERIOD,
        *(col("params")[name].alias(name) for name in TRAINING_SETTINGS)
    )
    scores = stats.select("run_id", "cumulative_return", "sharpe", "max_drawdown")
    return summarize_with_median(
        scores.join(hyperparameters, "run_id"),
        (*TEST_PERIOD, *TRAINING_SETTINGS),
        "sharpe",
        lambda median: [
            count("*").alias("n_runs"),
            avg("cumulative_return").alias("mean_return"),
            stddev_samp("cumulative_return").alias("std_return"),
            median.alias("median_sharpe"),
            F.min("max_drawdown").alias("worst_drawdown"),
        ],
    )
