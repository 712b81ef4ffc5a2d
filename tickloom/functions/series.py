"""Window expressions over ordered series, such as a ticker's bars or a run's account values."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    first,
    lag,
    last,
    lead,
    percent_rank,
    row_number,
)

from tickloom.functions.numeric import ColumnOrName, as_column, relative_change


class SeriesSpec:
    """The partition keys (`keys`) and sort columns (`order`) that define a time series.

    All windows from one `SeriesSpec` share a shuffle and a sort. A series has one row per point in
    time, so window partition size is bounded by the time range rather than the table size.
    """

    def __init__(self, keys: Sequence[str], *order: str):
        self.keys = tuple(keys)
        self.order = order

    @cached_property
    def ordered(self) -> WindowSpec:
        """Ordered window for ranking functions, `lag` and `lead`."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @cached_property
    def running(self) -> WindowSpec:
        """Window over all rows up to and including the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def earlier(self) -> WindowSpec:
        """Window over all rows before the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def whole(self) -> WindowSpec:
        """Ordered window over the entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a rolling window of up to `window_size` rows, including the current row."""
        if window_size < 1:
            raise ValueError(f"a window needs at least one row, not {window_size}")
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def position(self) -> Column:
        """Return the zero-based row index within the series."""
        return row_number().over(self.ordered).cast("long") - 1

    def previous(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return `value` lagged by `offset` rows, or null if there is no such row."""
        return lag(value, offset).over(self.ordered)

    def following(self, value: ColumnOrName) -> Column:
        """Return `value` from the next row, or null on the last row."""
        return lead(value).over(self.ordered)

    def change(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the difference from the value `offset` rows earlier."""
        return as_column(value) - self.previous(value, offset)

    def step_return(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the relative change from the value `offset` rows earlier."""
        return relative_change(value, self.previous(value, offset))

    def cumulative_return(self, value: ColumnOrName) -> Column:
        """Return the relative change since the first row."""
        return relative_change(value, first(value).over(self.running))

    def drawdown(self, value: ColumnOrName) -> Column:
        """Return the relative change from the running maximum."""
        return relative_change(value, F.max(value).over(self.running))

    def progress(self) -> Column:
        """Return the percent rank (0 to 1), so that series of different lengths share an axis."""
        return percent_rank().over(self.ordered)

    def filled(self, value: ColumnOrName) -> Column:
        """Forward-fill nulls, and back-fill leading nulls with the first non-null value."""
        return coalesce(
            last(value, ignorenulls=True).over(self.running),
            first(value, ignorenulls=True).over(self.whole),
        )
