"""Compute value bar boundaries: a bar starts at each threshold multiple of cumulative traded value.

These operators work on one row per basket and minute. Values are aggregated across tickers first,
so the cost of the running total does not depend on basket size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    median,
    struct,
    to_date,
)

from tickloom.config import BARS_PER_DAY, NEW_YORK_SESSION, TradingSession
from tickloom.functions.market_time import minute_of_session, session_open
from tickloom.functions.numeric import MONEY_TYPE, or_zero, traded_value
from tickloom.functions.series import SeriesSpec
from tickloom.operators.align import BASKET_KEY, align_to_grid, with_spans


def compute_basket_dollar_volume(
    panel: DataFrame, keys: Sequence[str] = BASKET_KEY
) -> DataFrame:
    """Sum the exact `traded_value` across tickers for each group and minute."""
    return panel.groupBy(*keys, "timestamp").agg(
        F.sum(traded_value()).alias("traded_value")
    )


def compute_sparse_dollar_volume(
    panel: DataFrame, session: TradingSession = NEW_YORK_SESSION
) -> DataFrame:
    """Compute basket dollar volume for each minute with data and for that day's session open.

    `panel` must have its prices filled, but may be sparse because idle minutes add no volume.
    """
    open_entry = struct(session_open("timestamp", session), lit(0))
    minute_entry = struct("timestamp", "traded_value")
    entry_schema = f"struct<timestamp: timestamp_ntz, traded_value: {MONEY_TYPE}>"
    return (
        compute_basket_dollar_volume(panel)
        .repartition(*BASKET_KEY)
        .select(
            *BASKET_KEY,
            inline(
                array(open_entry.cast(entry_schema), minute_entry.cast(entry_schema))
            ),
        )
        .groupBy(*BASKET_KEY, "timestamp")
        .agg(F.sum("traded_value").alias("traded_value"))
    )


def compute_bar_threshold(dollar_volume: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each basket's traded value per bar that yields `bars_per_day` on an average day.

    `targets` has `basket_id` and `bars_per_day`. `usable` is false for thresholds below 1.
    """
    daily_totals = dollar_volume.groupBy(*BASKET_KEY, to_date("timestamp")).agg(
        F.sum("traded_value").alias("value")
    )
    basket_totals = daily_totals.groupBy(*BASKET_KEY).agg(
        count("*").alias("n_days"), F.sum("value").alias("total_value")
    )
    return (
        basket_totals.join(targets, "basket_id")
        .withColumn("threshold", _threshold())
        .withColumn("usable", col("threshold") >= 1)
    )


def assign_bar_ids(
    dollar_volume: DataFrame, keys: Sequence[str] = BASKET_KEY
) -> DataFrame:
    """Add `running_value` and `bar_id` to minute rows with `traded_value` and an integer `threshold`.

    The minute that reaches a multiple of the threshold starts the next bar. The excess carries
    over, so a volume spike can skip IDs. The optional `carried` column holds prior traded value.
    """
    running_total = F.sum("traded_value").over(SeriesSpec(keys, "timestamp").running)
    if "carried" in dollar_volume.columns:
        running_total += or_zero("carried")
    return _with_bar_id(dollar_volume.withColumn("running_value", running_total))


def cut_bars(
    panel: DataFrame, targets: DataFrame, session: TradingSession = NEW_YORK_SESSION
) -> DataFrame:
    """Compute the threshold and bar ID for every grid minute of a filled, possibly sparse panel.

    Combines the logic of `compute_bar_threshold` and `assign_bar_ids`, using window aggregates so
    the totals share one shuffle and sort with the running sum. A basket gets a separate set of
    bars for each of its rows in `targets`.
    """
    series = SeriesSpec(BASKET_KEY, "timestamp")
    is_session_open = minute_of_session("timestamp", session) == 0
    totals = with_spans(
        compute_sparse_dollar_volume(panel, session), series, session
    ).withColumns(
        {
            "running_value": F.sum("traded_value").over(series.running),
            "total_value": F.sum("traded_value").over(series.whole),
            "n_days": count_if(is_session_open).over(series.whole),
        }
    )
    bar_ids = _with_bar_id(
        totals.join(targets, "basket_id").withColumn("threshold", _threshold())
    )
    return align_to_grid(
        bar_ids.drop("total_value", "n_days"), {"traded_value": lit(0)}
    )


def cut_market_bars(bars: DataFrame, bars_per_day: int = BARS_PER_DAY) -> DataFrame:
    """Assign a bar ID to each minute, treating all rows as a single basket.

    With no basket key to partition by, the running sum is partitioned by date and offset by the
    total of prior days. Only the daily totals (one row per day) use a single-partition window.
    """
    dollar_volume = compute_basket_dollar_volume(bars, keys=()).withColumn(
        "date", to_date("timestamp")
    )
    daily_series = SeriesSpec((), "date")
    daily_offsets = (
        dollar_volume.groupBy("date")
        .agg(F.sum("traded_value").alias("value"))
        .select(
            "date",
            F.sum("value").over(daily_series.earlier).alias("carried"),
            F.sum("value").over(daily_series.whole).alias("total_value"),
            count("*").over(daily_series.whole).alias("n_days"),
            lit(bars_per_day).alias("bars_per_day"),
        )
        .select("date", "carried", _threshold().alias("threshold"))
    )
    return assign_bar_ids(
        dollar_volume.join(broadcast(daily_offsets), "date"), ("date",)
    )


def sweep_bars_per_day(
    panel: DataFrame,
    baskets: DataFrame,
    candidates: Sequence[int],
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Compute bar count and duration statistics for each basket and candidate `bars_per_day`."""
    if not candidates or min(candidates) < 1:
        raise ValueError("every candidate must ask for at least one bar a day")
    bars_per_day = explode(lit(sorted(set(candidates)))).alias("bars_per_day")
    bar_ids = cut_bars(panel, baskets.select("basket_id", bars_per_day), session)
    group_keys = ("basket_id", "bars_per_day", "threshold")
    bars = bar_ids.groupBy(*group_keys, "bar_id").agg(
        count("*").alias("duration"),
        (to_date(F.min("timestamp")) < to_date(F.max("timestamp"))).alias("overnight"),
    )
    return bars.groupBy(*group_keys).agg(
        count("*").alias("n_bars"),
        (F.max("bar_id") + 1 - count("*")).alias("n_skipped"),
        count_if("overnight").alias("n_overnight"),
        median("duration").alias("median_duration"),
        F.max("duration").alias("max_duration"),
    )


def _integer_divide(amount: str, integer_divisor: str) -> Column:
    """Return `amount div integer_divisor`. Decimal division is slow, so use bigint when it fits."""
    bigint_sql = f"try_cast({amount} AS bigint) div {integer_divisor}"
    decimal_sql = f"{amount} div {integer_divisor}"
    return coalesce(expr(bigint_sql), expr(decimal_sql))


def _threshold() -> Column:
    return _integer_divide("total_value", "(n_days * bars_per_day)")


def _with_bar_id(df: DataFrame) -> DataFrame:
    bar_id = _integer_divide("running_value", "nullif(threshold, 0)")
    return df.filter(col("threshold") >= 1).withColumn("bar_id", bar_id)
