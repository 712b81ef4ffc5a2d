"""Exponential and rolling smoothing as window expressions."""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    inline,
    last,
    least,
    lit,
    struct,
    when,
)

from tickloom.functions.numeric import or_zero
from tickloom.functions.series import SeriesSpec

# Smoothed price variants for agent training, the rolling window size and the EMA smoothing factor.
VARIANTS = ("min", "max", "mean", "ema")
WINDOW = 6
BETA = 2 / 7

# Values up to 1e50 can be divided by this weight without overflowing a double.
_MIN_WEIGHT = 1e-250


class DecayedSum(NamedTuple):
    """The sum over all lags k of `decay ** k` times the non-null `value` at lag k."""

    value: Column
    decay: float


def block_length(decay: float) -> int:
    """Return the rows per block in `with_decayed_sums`, given its smallest decay factor."""
    return int(math.log(_MIN_WEIGHT, decay))


def with_decayed_sums(
    df: DataFrame,
    keys: tuple[str, ...],
    position_col: str,
    sums: Mapping[str, DecayedSum],
) -> DataFrame:
    """Add a column for each of `sums`. `position_col` is the zero-based row index in each series.

    The recurrence `s = decay * s + x` equals `decay ** t` times a running sum of `x / decay ** t`,
    which a window can compute but which overflows on long series. The exponent therefore resets in
    each block, and each block adds the previous block's decayed total. Blocks are long enough that
    older rows have a weight below `_MIN_WEIGHT` under the fastest decay.
    """
    decays = sorted({term.decay for term in sums.values()})
    if not 0 <= decays[0] <= decays[-1] < 1:
        raise ValueError(f"decays must lie in [0, 1): {decays}")
    if decays[-1] == 0:
        return df.withColumns({name: term.value for name, term in sums.items()})

    block_size = block_length(decays[0])
    offset = col(position_col) % block_size
    weight_cols = {decay: f"_weight_{index}" for index, decay in enumerate(decays)}
    block = SeriesSpec((*keys, "_block"), position_col)
    series = SeriesSpec(keys, "_block", position_col)

    def sum_within_block(term: DecayedSum) -> Column:
        weight = col(weight_cols[term.decay])
        return weight * F.sum(term.value / weight).over(block.running)

    def add_carry(name: str, term: DecayedSum) -> Column:
        block_total = when(offset == block_size - 1, col(name))
        carry = or_zero(last(block_total, ignorenulls=True).over(series.earlier))
        return col(name) + col(weight_cols[term.decay]) * term.decay * carry

    weight_exprs = {
        name: F.pow(lit(decay), offset) for decay, name in weight_cols.items()
    }
    return (
        df.withColumns({"_block": col(position_col) - offset, **weight_exprs})
        .withColumns({name: sum_within_block(term) for name, term in sums.items()})
        .withColumns({name: add_carry(name, term) for name, term in sums.items()})
        .drop("_block", *weight_exprs)
    )


def smooth_closes(
    df: DataFrame,
    series: SeriesSpec,
    window: int = WINDOW,
    beta: float = BETA,
    lagged: bool = False,
) -> DataFrame:
    """Add `close_min`, `close_max` and `close_mean` over `window` rows, and `close_ema`.

    The EMA is seeded with the first close and uses `beta` as its smoothing factor. With `lagged`,
    each row takes the previous row's values to avoid look-ahead bias, and the first row of each
    series is dropped. Rows with a null close are filtered out.
    """
    if not 0 < beta <= 1:
        raise ValueError(f"beta must lie in (0, 1], not {beta}")
    close = col("close")
    frame = series.trailing(window)
    rolling = df.filter(close.isNotNull()).withColumns(
        {
            "close_min": F.min(close).over(frame),
            "close_max": F.max(close).over(frame),
            "close_mean": avg(close).over(frame),
            "_position": series.position(),
        }
    )
    # Floating-point error can push the mean of equal prices just outside their min/max range.
    clamped_mean = least(greatest("close_mean", "close_min"), "close_max")
    contribution = when(col("_position") == 0, close).otherwise(beta * close)
    smoothed = with_decayed_sums(
        rolling.withColumn("close_mean", clamped_mean),
        series.keys,
        "_position",
        {"close_ema": DecayedSum(contribution, 1 - beta)},
    )
    if lagged:
        lagged_cols = {
            f"close_{name}": series.previous(f"close_{name}") for name in VARIANTS
        }
        smoothed = smoothed.withColumns(lagged_cols).filter(col("_position") > 0)
    return smoothed.drop("_position")


def stack_variants(smoothed: DataFrame) -> DataFrame:
    """Unpivot each `smooth_closes` row to one row per `variant`, with that price as `close`."""
    variant_cols = {name: f"close_{name}" for name in VARIANTS}
    variant_rows = array(
        *(
            struct(lit(name).alias("variant"), col(source_col).alias("_smoothed"))
            for name, source_col in variant_cols.items()
        )
    )
    stacked = smoothed.select("*", inline(variant_rows)).withColumn(
        "close", col("_smoothed")
    )
    return stacked.drop("_smoothed", *variant_cols.values())
