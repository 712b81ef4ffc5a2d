"""Reconstruct and reconcile each ensemble's account from its recorded fills and holdings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    explode,
    last,
    lit,
    sequence,
    size,
    when,
)

from tickloom.config import FEE_RATE, INITIAL_CASH
from tickloom.functions.numeric import finite_or_null, or_zero
from tickloom.functions.series import SeriesSpec
from tickloom.operators.daily import (
    DAILY_KEY,
    attach_latest_close,
    select_positive_closes,
)
from tickloom.operators.portfolio import ACCEPTED
from tickloom.operators.skew import lookup_join

# Absolute tolerance for comparing share counts.
SHARE_TOLERANCE = 1e-4

_STEP_KEY = ["ensemble_id", "step"]
_POSITION_STEPS = SeriesSpec(("ensemble_id", "tic"), "step")


def attach_step_dates(steps: DataFrame, curves: DataFrame) -> DataFrame:
    """Add the earliest `date` reported by any strategy to each step from `select_usable_steps`."""
    return steps.join(
        curves.groupBy(*_STEP_KEY).agg(F.min("date").alias("date")), _STEP_KEY
    )


def validate_fills(
    fills: DataFrame, steps: DataFrame, daily: DataFrame, fee_rate: float = FEE_RATE
) -> DataFrame:
    """Deduplicate fills and add `status`. Accepted fills get a `cash_flow` at their step's close."""
    status = (
        when(col("date").isNull(), "unknown_step")
        .when(finite_or_null("shares").isNull(), "bad_shares")
        .when(col("close").isNull(), "no_price")
        .otherwise(ACCEPTED)
    )
    cost = (col("shares") + fee_rate * F.abs("shares")) * col("close")
    dated_fills = fills.distinct().join(
        steps.select(*_STEP_KEY, "date"), _STEP_KEY, "left"
    )
    return lookup_join(
        dated_fills, select_positive_closes(daily), DAILY_KEY, "left"
    ).select(
        *fills.columns,
        status.alias("status"),
        when(status == ACCEPTED, -cost).alias("cash_flow"),
    )


def compute_account_curves(
    validated_fills: DataFrame,
    steps: DataFrame,
    daily: DataFrame,
    initial_cash: float = INITIAL_CASH,
) -> DataFrame:
    """Value the account before each step's fills and compare it with the candidate strategies.

    `steps` comes from `attach_step_dates`. Positions are marked to their latest positive close.
    Negative cash balances and short positions are allowed.
    """
    last_steps = steps.groupBy("ensemble_id").agg(F.max("step").alias("last_step"))
    accepted_fills = lookup_join(
        validated_fills.filter(col("status") == ACCEPTED), last_steps, ["ensemble_id"]
    )
    balances = accepted_fills.withColumns(
        {
            "held": F.sum("shares").over(_POSITION_STEPS.running),
            "net_cash": F.sum("cash_flow").over(_POSITION_STEPS.running),
            "until": coalesce(_POSITION_STEPS.following("step"), "last_step"),
        }
    )
    positions = (
        balances.filter(col("step") < col("until"))
        .withColumn("step", explode(sequence(col("step") + 1, "until")))
        .join(steps.select(*_STEP_KEY, "date"), _STEP_KEY)
    )
    accounts = (
        attach_latest_close(positions, daily)
        .groupBy(*_STEP_KEY)
        .agg(
            F.sum("net_cash").alias("net_cash"),
            F.sum(col("held") * col("price")).alias("marked"),
        )
    )

    cash = initial_cash + or_zero("net_cash")
    holdings_value = or_zero("marked")
    best_value = array_max("wealth")
    total_value = aggregate("wealth", lit(0.0), lambda acc, value: acc + value)
    best_index = array_position("wealth", best_value).cast("int")
    return steps.join(accounts, _STEP_KEY, "left").select(
        *(name for name in steps.columns if name not in ("strategies", "wealth")),
        cash.alias("cash"),
        holdings_value.alias("holdings_value"),
        (cash + holdings_value).alias("account_value"),
        element_at("strategies", best_index).alias("best_strategy"),
        best_value.alias("best_value"),
        (total_value / size("wealth")).alias("mean_value"),
        (cash + holdings_value - best_value).alias("excess_value"),
    )


def reconcile_positions(
    fills: DataFrame, holdings: DataFrame, tolerance: float = SHARE_TOLERANCE
) -> DataFrame:
    """Reconcile each recorded holding against the cumulative fills of all earlier steps.

    The `status` is `ok`, `unrecorded`, `break` where a difference first appears or changes, or
    `carried` where it persists. A missing fill is therefore reported as a single break.
    """
    records = (
        fills.unionByName(holdings, allowMissingColumns=True)
        .groupBy(*_STEP_KEY, "tic")
        .agg(*(F.max(finite_or_null(name)).alias(name) for name in ("shares", "held")))
        .withColumn("expected", or_zero(F.sum("shares").over(_POSITION_STEPS.earlier)))
        .withColumn("difference", col("held") - col("expected"))
    )
    previous_difference = last("difference", ignorenulls=True).over(
        _POSITION_STEPS.earlier
    )
    status = (
        when(col("held").isNull(), "unrecorded")
        .when(F.abs("difference") <= tolerance, "ok")
        .when(F.abs(col("difference") - previous_difference) <= tolerance, "carried")
        .otherwise("break")
    )
    return records.withColumn("status", status)
