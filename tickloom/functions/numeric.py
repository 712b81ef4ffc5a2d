"""Numeric column expressions that represent missing values only as null."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide, when

ColumnOrName = Column | str

# Decimal sums do not depend on row order, so bar boundaries are deterministic.
MONEY_TYPE = "decimal(38,4)"

_INFINITY = float("inf")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < _INFINITY, as_column(value))


def non_negative_or_null(value: ColumnOrName) -> Column:
    """Replace negative and non-finite values with null."""
    value = as_column(value)
    return when((value >= 0) & (value < _INFINITY), value)


def is_positive(value: ColumnOrName) -> Column:
    """Check for finite, positive values using comparisons that support predicate pushdown."""
    value = as_column(value)
    return (value > 0) & (value < _INFINITY)


def any_null(columns: Iterable[ColumnOrName]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, map(isnull, columns))


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `value / base - 1`, or null if `base` is 0."""
    return try_divide(value, base) - 1


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(value, lit(0))


def positive_count_or_default(count: ColumnOrName, default: int) -> Column:
    """Return the requested count, or `default` if it is null or less than 1."""
    count = as_column(count)
    return when(count >= 1, count).otherwise(default)


def traded_value(
    price: ColumnOrName = "vwap", volume: ColumnOrName = "volume"
) -> Column:
    """Return `price * volume` as a decimal rounded half up to 4 places, or 0 if either is null."""
    return or_zero((as_column(price) * as_column(volume)).cast(MONEY_TYPE))
