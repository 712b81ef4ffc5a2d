"""Downside risk, tail risk and stability metrics for equity curves."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    kurtosis,
    log,
    percentile,
    regr_r2,
    skewness,
    sqrt,
    stddev_samp,
    when,
)

from tickloom.config import TRADING_DAYS_PER_YEAR
from tickloom.functions.series import SeriesSpec
from tickloom.operators.performance import performance_aggregates, with_returns

# The fraction of returns in each tail, and the number of standard deviations for value at risk.
TAIL_SHARE = 0.05
RISK_DEVIATIONS = 2

# Returns and standard deviations below this are rounding noise and are never used as divisors.
_MIN_RISK = 1e-9


def compute_risk_profile(
    curves: DataFrame,
    series: SeriesSpec,
    periods_per_year: float = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute risk metrics from each curve's step returns. Undefined metrics are null.

    - `sortino`: the Sharpe ratio with downside deviation as the risk measure.
    - `omega`: total gains divided by total losses.
    - `stability`: the R-squared of a linear fit to the log account value.
    - `skewness` and `excess_kurtosis`: computed from population moments.
    - `tail_ratio`: the absolute ratio of the 95th percentile to the 5th.
    - `value_at_risk`: the mean return minus two standard deviations.
    - `calmar`: the annual return divided by the absolute maximum drawdown.
    """
    ret = col("ret")
    volatility = stddev_samp("ret")
    gain = (F.abs(ret) + ret) / 2
    loss = (F.abs(ret) - ret) / 2
    log_value = log("account_value")
    tail_percentiles = percentile(ret, [TAIL_SHARE, 1 - TAIL_SHARE])
    scaled_mean_return = math.sqrt(periods_per_year) * avg(ret)
    metrics = {
        "n_returns": count(ret),
        "sortino": _reward_risk_ratio(scaled_mean_return, sqrt(avg(loss * loss))),
        "omega": _reward_risk_ratio(F.sum(gain), F.sum(loss)),
        "stability": when(
            stddev_samp(log_value) >= _MIN_RISK, regr_r2(log_value, "step")
        ),
        "skewness": when(volatility >= _MIN_RISK, skewness(ret)),
        "excess_kurtosis": when(volatility >= _MIN_RISK, kurtosis(ret)),
        "tail_ratio": _reward_risk_ratio(
            F.abs(tail_percentiles[1]), F.abs(tail_percentiles[0])
        ),
        "value_at_risk": avg(ret) - RISK_DEVIATIONS * volatility,
    }
    stats = (
        with_returns(curves, series)
        .groupBy(*series.keys)
        .agg(
            *performance_aggregates(periods_per_year),
            *(c.alias(name) for name, c in metrics.items())
        )
    )
    calmar = _reward_risk_ratio(col("annual_return"), -col("max_drawdown"))
    return stats.select(*series.keys, *metrics, calmar.alias("calmar"))


def _reward_risk_ratio(reward: Column, risk: Column) -> Column:
    return when(risk >= _MIN_RISK, reward / risk)
