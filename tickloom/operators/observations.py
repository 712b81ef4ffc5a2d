"""Split panels into periods and build the agent's observation vector for each step."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    date_from_unix_date,
    explode,
    lit,
    size,
    when,
)
from pyspark.sql.types import DateType

from tickloom.config import INITIAL_CASH, TRADE_PERIOD, TRAIN_PERIOD, Period
from tickloom.functions.series import SeriesSpec
from tickloom.operators.reshape import pivot_panel

SPLITS = {"train": TRAIN_PERIOD, "trade": TRADE_PERIOD}


def in_period(df: DataFrame, period: Period) -> Column:
    """Return a predicate for rows whose `date`, compared as an ISO string, falls in `period`.

    For a `DateType` column the bounds are converted to dates to preserve predicate pushdown.
    """
    if isinstance(df.schema["date"].dataType, DateType):
        start, end = map(_first_date_from, period)
    else:
        start, end = period
    return (col("date") >= start) & (col("date") < end)


def filter_to_period(df: DataFrame, period: Period) -> DataFrame:
    """Filter rows to `period`. Compute features first, or their warm-up will fall inside it."""
    return df.filter(in_period(df, period))


def with_split(df: DataFrame, splits: Mapping[str, Period] = SPLITS) -> DataFrame:
    """Add the period name as `split`. A row appears once for every period that contains it."""
    predicates = {name: in_period(df, period) for name, period in splits.items()}
    split_names = array(
        *(when(predicate, name) for name, predicate in predicates.items())
    )
    return (
        df.filter(reduce(or_, predicates.values()))
        .withColumn("split", explode(split_names))
        .filter(col("split").isNotNull())
    )


def build_timestep_index(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's distinct dates with a zero-based `step` index."""
    return (
        df.select(*keys, "date")
        .distinct()
        .withColumn("step", SeriesSpec(keys, "date").position())
    )


def state_vector(cash: Column, holdings: Column, features: Sequence[str]) -> Column:
    """Build the state array from a wide panel: cash, N closes, N holdings, N values per feature."""
    return concat(array(cash), "close", holdings, *features).cast("array<double>")


def build_state_vectors(
    panel: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    cash: float = INITIAL_CASH,
) -> DataFrame:
    """Build one `state` per group and date for an account with its initial cash and no holdings."""
    fields = list(dict.fromkeys(("close", *features)))
    n_tickers = size("tickers")
    # Index steps on the dates alone; a window over the vectors would put a whole basket in one task.
    return pivot_panel(
        panel, keys, "date", fields, build_timestep_index(panel, keys)
    ).select(
        *keys,
        "step",
        "date",
        n_tickers.alias("n_tickers"),
        state_vector(lit(cash), array_repeat(lit(0.0), n_tickers), features).alias(
            "state"
        ),
    )


def describe_observations(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the trading environment dimensions for each group from `build_state_vectors`."""
    return observations.groupBy(*keys).agg(
        F.sum("n_tickers").alias("n_rows"),
        count("*").alias("n_steps"),
        F.max("n_tickers").alias("n_tickers"),
        F.max(size("state")).alias("state_length"),
    )


def _first_date_from(text: str) -> Column:
    """Return the earliest date whose ISO string sorts at or after `text`."""
    ordinals = range(date.min.toordinal(), date.max.toordinal() + 1)
    day_offset = bisect_left(
        ordinals, text, key=lambda ordinal: date.fromordinal(ordinal).isoformat()
    )
    return date_from_unix_date(lit(day_offset + (date.min - date(1970, 1, 1)).days))
