"""Technical indicators over any series of bars, computed together after a single shuffle.

Rolling windows may be partial at the start of a series, standard deviations use the sample
formula, and undefined values are null. There is no lookahead: no value depends on a later row.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from tickloom.config import INDICATORS
from tickloom.functions.numeric import any_null, or_zero
from tickloom.functions.series import SeriesSpec
from tickloom.operators.smoothing import DecayedSum, block_length, with_decayed_sums

_NAME_PATTERN = re.compile(
    r"macd|boll_[ul]b|(rsi|cci|dx)_[1-9][0-9]*|close_[1-9][0-9]*_sma"
)
_POSITION = "_position"
_PRICED = "_priced"

# Minimum subframe size when splitting a window frame. All default indicators share this size.
_SUBFRAME_ROWS = 10
# Above this many terms, the generated code for a sum is too large for the JVM to compile.
_MAX_TERMS = 32
# A weight this far below the noise floor has no numerical effect on a movement above the floor.
_NEGLIGIBLE_THRESHOLD = 1e-40


@dataclass(frozen=True)
class Indicator:
    """A row-level `value` expression and the intermediate columns it depends on.

    `windows` are computed first. Decayed `sums` and the window expressions in `totals` may
    reference them, and `derived` columns may reference both `windows` and `totals`.
    """

    value: Column
    windows: dict[str, Column] = field(default_factory=dict)
    sums: dict[str, DecayedSum] = field(default_factory=dict)
    totals: dict[str, Column] = field(default_factory=dict)
    derived: dict[str, Column] = field(default_factory=dict)

    @property
    def decay(self) -> float:
        """The smallest (fastest) decay factor in `sums`, or 0 if there are none."""
        return min((term.decay for term in self.sums.values()), default=0.0)


def sma(series: SeriesSpec, length: int) -> Indicator:
    """Build the simple moving average of the last `length` closes."""
    return _moving_average(series, "close", col("close"), length)


def bollinger(series: SeriesSpec, n_std: float, length: int = 20) -> Indicator:
    """Build the Bollinger band `n_std` standard deviations above the moving average."""
    middle_band = sma(series, length)
    stddev_col = f"_spread_{length}"
    windows = {
        **middle_band.windows,
        stddev_col: stddev_samp("close").over(series.trailing(length)),
    }
    return Indicator(
        middle_band.value + n_std * col(stddev_col), windows, totals=middle_band.totals
    )


def macd(series: SeriesSpec, fast: int = 12, slow: int = 26) -> Indicator:
    """Build the MACD: the fast minus the slow exponential moving average of the closes."""
    # Subtracting the first close leaves the MACD unchanged and gives exactly 0 for flat prices.
    rebased_close = col("close") - col("_first_close")
    sums = {
        f"_span_{span}": DecayedSum(rebased_close, 1 - 2 / (span + 1))
        for span in (fast, slow)
    }
    fast_ema, slow_ema = (
        col(name) / _total_weight(term.decay) for name, term in sums.items()
    )
    windows = {"_first_close": first("close").over(series.running)}
    return Indicator(fast_ema - slow_ema, windows, sums)


def rsi(series: SeriesSpec, length: int, noise_floor: float = 0.0) -> Indicator:
    """Build Wilder's relative strength index: smoothed gains as a percentage of total movement."""
    gains = f"_gains_{length}"
    losses = f"_losses_{length}"
    decay = 1 - 1 / length
    sums = {
        gains: DecayedSum(greatest(col("_change"), lit(0.0)), decay),
        losses: DecayedSum(greatest(-col("_change"), lit(0.0)), decay),
    }
    value = _percent_of_movement(
        col(gains), col(gains) + col(losses), decay, noise_floor
    )
    return Indicator(value, {"_change": or_zero(series.change("close"))}, sums)


def dx(series: SeriesSpec, length: int, noise_floor: float = 0.0) -> Indicator:
    """Build Wilder's directional movement index: the imbalance between smoothed +DM and -DM."""
    plus_dm = f"_plus_{length}"
    minus_dm = f"_minus_{length}"
    decay = 1 - 1 / length
    up, down = col("_up"), col("_down")
    windows = {
        "_up": or_zero(series.change("high")),
        "_down": or_zero(-series.change("low")),
    }
    sums = {
        plus_dm: DecayedSum(when((up > down) & (up > 0), up).otherwise(0.0), decay),
        minus_dm: DecayedSum(
            when((down > up) & (down > 0), down).otherwise(0.0), decay
        ),
    }
    net = F.abs(col(plus_dm) - col(minus_dm))
    total = col(plus_dm) + col(minus_dm)
    return Indicator(
        _percent_of_movement(net, total, decay, noise_floor), windows, sums
    )


def cci(series: SeriesSpec, length: int) -> Indicator:
    """Build Lambert's commodity channel index: the typical price's scaled deviation from its SMA."""
    typical_price = (col("high") + col("low") + col("close")) / 3
    mean = _moving_average(series, "typical", typical_price, length)
    mad_col = f"_deviation_{length}"
    deviation_sum = _sum_absolute_deviations(series, typical_price, mean.value, length)
    # A mean absolute deviation below this threshold is rounding error on flat prices.
    return Indicator(
        when(
            col(mad_col) > 1e-12 * typical_price,
            (typical_price - mean.value) / (0.015 * col(mad_col)),
        ),
        windows={**mean.windows, **deviation_sum.windows},
        totals={**mean.totals, **deviation_sum.totals},
        derived={mad_col: deviation_sum.value / _frame_row_count(length)},
    )


def add_indicators(
    df: DataFrame,
    series: SeriesSpec,
    names: Sequence[str] = INDICATORS,
    noise_floor: float = 0.0,
) -> DataFrame:
    """Add a column for each named indicator, raising `ValueError` for unknown names.

    Names are `macd`, `boll_ub`, `boll_lb`, `rsi_<n>`, `cci_<n>`, `dx_<n>` and `close_<n>_sma`.
    Rows missing `high`, `low` or `close` get nulls and are excluded from the series. RSI and DX
    are null where their mean movement is 0 or below `noise_floor`.
    """
    priced_series = SeriesSpec((*series.keys, _PRICED), *series.order)
    check_indicator_names(names)
    indicators = {
        name: _build_indicator(name, priced_series, noise_floor) for name in names
    }

    windows = {_POSITION: priced_series.position()}
    totals = {}
    derived = {}
    for indicator in indicators.values():
        windows |= indicator.windows
        totals |= indicator.totals
        derived |= indicator.derived
    result = (
        df.withColumn(_PRICED, has_prices()).withColumns(windows).withColumns(totals)
    )
    result = result.withColumns(derived)

    # Indicators with the same decay share a pass. Compute each as early as possible so that its
    # intermediate columns can be pruned from later passes.
    for decays in _group_decays(
        {indicator.decay for indicator in indicators.values()}, noise_floor
    ):
        group = {
            name: indicator
            for name, indicator in indicators.items()
            if indicator.decay in decays
        }
        if sums := {
            name: term
            for indicator in group.values()
            for name, term in indicator.sums.items()
        }:
            result = with_decayed_sums(result, priced_series.keys, _POSITION, sums)
        values = {
            name: when(col(_PRICED), indicator.value)
            for name, indicator in group.items()
        }
        result = result.withColumns(values)
    return result.select(*dict.fromkeys([*df.columns, *names]))


def has_prices() -> Column:
    """Return a predicate for rows with the non-null high, low and close that indicators require."""
    return ~any_null(("high", "low", "close"))


def check_indicator_names(names: Sequence[str]) -> None:
    """Raise `ValueError` if any name is not supported by `add_indicators`."""
    if unknown := [name for name in names if not _NAME_PATTERN.fullmatch(name)]:
        raise ValueError(
            f"unknown indicators {unknown}; names must match {_NAME_PATTERN.pattern}"
        )


def _group_decays(decays: set[float], noise_floor: float) -> list[list[float]]:
    """Group decay factors, fastest first. Each group costs a sort and two windows.

    A slower decay is grouped with a faster one if the truncation error from the shorter blocks is
    negligible relative to `noise_floor`.
    """
    groups: list[list[float]] = []
    for decay in sorted(decays):
        fastest = groups[-1][0] if groups else 0
        if (
            fastest
            and decay ** block_length(fastest) < _NEGLIGIBLE_THRESHOLD * noise_floor
        ):
            groups[-1].append(decay)
        else:
            groups.append([decay])
    return groups


def _build_indicator(name: str, series: SeriesSpec, noise_floor: float) -> Indicator:
    match name.split("_"):
        case ["boll", band]:
            return bollinger(series, 2 if band == "ub" else -2)
        case ["rsi", length]:
            return rsi(series, int(length), noise_floor)
        case ["cci", length]:
            return cci(series, int(length))
        case ["dx", length]:
            return dx(series, int(length), noise_floor)
        case ["close", length, "sma"]:
            return sma(series, int(length))
        case _:
            return macd(series)


def _split_window_frame(
    series: SeriesSpec, name: str, aggregate: Column, length: int
) -> tuple[dict[str, Column], list[Column]]:
    """Return subframe window expressions and the lagged copies that cover the last `length` rows.

    Spark recomputes a sliding frame for every row, so a few short frames are much cheaper than
    one long frame. Unlike a difference of running sums, this loses no precision. A subframe that
    lies before the start of the series is null.
    """
    max_size = max(_SUBFRAME_ROWS, math.isqrt(length))
    sizes = {lag: min(max_size, length - lag) for lag in range(0, length, max_size)}
    windows = {
        f"{name}_{n}": aggregate.over(series.trailing(n)) for n in set(sizes.values())
    }
    lagged_subframes = [
        series.previous(f"{name}_{n}", lag) for lag, n in sizes.items() if lag
    ]
    return windows, [col(f"{name}_{sizes[0]}"), *lagged_subframes]


def _moving_average(
    series: SeriesSpec, name: str, value: Column, length: int
) -> Indicator:
    windows, partial_sums = _split_window_frame(
        series, f"_{name}_sum", F.sum(value), length
    )
    count = _frame_row_count(length)
    mean_col = f"_{name}_mean_{length}"
    total = reduce(add, map(or_zero, partial_sums))
    return Indicator(col(mean_col), windows, totals={mean_col: or_zero(total / count)})


def _frame_row_count(length: int) -> Column:
    return least(col(_POSITION) + 1, lit(length))


def _sum_absolute_deviations(
    series: SeriesSpec, typical_price: Column, mean: Column, length: int
) -> Indicator:
    """Sum the absolute deviations of the last `length` typical prices from the current row's `mean`.

    No window aggregate can express this. Short frames are unrolled into individual terms, which
    Spark compiles. Long frames use an array aggregate, which Spark interprets.
    """
    if length <= _MAX_TERMS:
        # Null checks would triple the generated code. Instead, lags before the start of the series
        # default to the current price, and those extra deviations are subtracted afterwards.
        current_price = col("_typical")
        lags = {
            f"_typical_{lag}": call_function(
                "lag", current_price, lit(lag), current_price
            ).over(series.ordered)
            for lag in range(1, length)
        }
        terms = [F.abs(price - mean) for price in (current_price, *map(col, lags))]
        deviation_sum = (
            reduce(add, terms) - (length - _frame_row_count(length)) * terms[0]
        )
        return Indicator(
            deviation_sum, {"_typical": or_zero(typical_price)}, totals=lags
        )
    windows, subframes = _split_window_frame(
        series, "_typical_list", collect_list(typical_price), length
    )
    prices_col = f"_typicals_{length}"
    frame = concat(*(coalesce(subframe, array()) for subframe in subframes))
    deviation_sum = F.aggregate(
        prices_col, lit(0.0), lambda acc, price: acc + F.abs(price - mean)
    )
    return Indicator(deviation_sum, windows, totals={prices_col: frame})


def _total_weight(decay: float) -> Column:
    """Return the cumulative weight that normalizes a decayed sum into a weighted mean."""
    return (1 - F.pow(lit(decay), col(_POSITION) + 1)) / (1 - decay)


def _percent_of_movement(
    part: Column, total: Column, decay: float, noise_floor: float
) -> Column:
    percent = 100 * try_divide(part, total)
    return (
        when(total >= noise_floor * _total_weight(decay), percent)
        if noise_floor
        else percent
    )
