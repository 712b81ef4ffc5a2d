"""Update per-series summaries incrementally, so cost scales with batch size rather than history.

A summary aggregates all rows of its series so far, and later rows are merged directly into it.
A series is replayed from stored history only when it receives a late or corrected row.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.numeric import relative_change
from tickloom.functions.series import SeriesSpec
from tickloom.operators.smoothing import BETA, WINDOW
from tickloom.sources.store import Store, Table


class Backlog(NamedTuple):
    """The stored `summaries` that are still valid, and the distinct `rows` they do not cover."""

    summaries: DataFrame
    rows: DataFrame


def find_backlog(
    store: Store, summaries: Table, history: Table, incoming: DataFrame, is_late: Column
) -> Backlog:
    """Return the valid summaries and unaggregated rows for each series in `incoming`.

    `incoming` must already be staged in `history`. `is_late` compares an incoming row with the
    summary of its series.
    """
    keys = list(summaries.key)
    existing = store.lookup(summaries, incoming)
    if not store.has(summaries):
        return Backlog(existing, incoming)
    stale = incoming.join(existing, keys).filter(is_late).select(*keys).distinct()
    replayed = store.lookup(history, stale, keys)
    return Backlog(
        existing.join(stale, keys, "left_anti"), incoming.union(replayed).distinct()
    )


def update_drawdowns(backlog: Backlog, keys: tuple[str, ...]) -> DataFrame:
    """Update each curve's return and drawdown from backlog rows with `step` and `account_value`."""
    point_summaries = backlog.rows.select(
        *keys,
        lit(1).alias("n_points"),
        col("step").alias("last_step"),
        *(
            col("account_value").alias(name)
            for name in ("first_value", "last_value", "peak")
        ),
    )
    combined = point_summaries.unionByName(backlog.summaries, allowMissingColumns=True)
    running_peak = F.max("peak").over(SeriesSpec(keys, "last_step").running)
    first = min_by("first_value", "last_step")
    last = max_by("last_value", "last_step")
    return (
        combined.withColumn(
            "drawdown_pct", relative_change("last_value", running_peak) * 100
        )
        .groupBy(*keys)
        .agg(
            F.sum("n_points").alias("n_points"),
            F.max("last_step").alias("last_step"),
            (relative_change(last, first) * 100).alias("return_pct"),
            max_by("drawdown_pct", "last_step").alias("drawdown_pct"),
            F.min(least("drawdown_pct", "max_drawdown_pct")).alias("max_drawdown_pct"),
            first.alias("first_value"),
            last.alias("last_value"),
            F.max("peak").alias("peak"),
        )
    )


def update_smoothed_closes(
    backlog: Backlog, window: int = WINDOW, beta: float = BETA
) -> DataFrame:
    """Update each ticker's latest `smooth_closes` row from the daily bars in the backlog."""
    day_summaries = backlog.rows.filter(col("close").isNotNull()).select(
        "tic",
        lit(1).alias("n_days"),
        col("date").alias("last_date"),
        col("close").alias("close_ema"),
        array("close").alias("recent_closes"),
    )
    series = SeriesSpec(("tic",), "last_date")
    combined = day_summaries.union(
        backlog.summaries.select(*day_summaries.columns)
    ).withColumns(
        {
            "is_oldest": series.position() == 0,
            "age": count("*").over(series.whole) - 1 - series.position(),
        }
    )
    weight = when(col("is_oldest"), 1.0).otherwise(beta) * F.pow(lit(1 - beta), "age")
    recent = collect_list(
        when(col("age") < window, struct("last_date", "recent_closes"))
    )
    closes = flatten(sort_array(recent)["recent_closes"])
    aggregated = combined.groupBy("tic").agg(
        F.sum("n_days").alias("n_days"),
        F.max("last_date").alias("last_date"),
        F.sum(weight * col("close_ema")).alias("close_ema"),
        reverse(F.slice(reverse(closes), 1, window)).alias("recent_closes"),
    )
    low = array_min("recent_closes")
    high = array_max("recent_closes")
    total = aggregate("recent_closes", lit(0.0), lambda acc, close: acc + close)
    # Clamp the mean: floating-point error can push it outside [low, high] when prices are equal.
    mean = least(greatest(total / size("recent_closes"), low), high)
    return aggregated.withColumns(
        {"close_min": low, "close_max": high, "close_mean": mean}
    )
