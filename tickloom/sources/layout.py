"""Partition layouts for stored tables, and the filters that prune partitions on lookup."""

from collections.abc import Collection, Iterable
from functools import reduce
from itertools import groupby
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat_ws,
    floor,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.types import ArrayType

N_BUCKETS = 8
STEPS_PER_PERIOD = 256


class Layout(NamedTuple):
    """Partitioning by the `period` of one key column and the hash `bucket` of another.

    A period is a month for dates and timestamps, and a fixed-size block for steps. A partition may
    contain multiple files. Each is sorted by the key column `sorted_by`, so that scans filtering
    on it can skip row groups and pages.
    """

    period: str | None = None
    bucket: str | None = None
    sorted_by: str | None = None

    def folders(self) -> dict[str, Column]:
        """Return the partition column expressions by name."""
        partition_cols = {}
        if self.period == "step":
            partition_cols["period"] = floor(col(self.period) / STEPS_PER_PERIOD)
        elif self.period:
            partition_cols["period"] = year(self.period) * 100 + month(self.period)
        if self.bucket:
            partition_cols["bucket"] = pmod(xxhash64(self.bucket), N_BUCKETS)
        return partition_cols

    def within(self, columns: Collection[str]) -> "Layout":
        """Return the layout restricted to `columns`."""
        return Layout(*(name if name in columns else None for name in self))

    def around(self, df: DataFrame) -> Column:
        """Build a scan filter for the partitions of `df` and its `sorted_by` range per period."""
        stats = self._extents(df)
        if not stats:
            return lit(False)
        partition_cols = list(self.folders())
        partition_keys = [
            "/".join(str(row[name]) for name in partition_cols) for row in stats
        ]
        in_partitions = concat_ws("/", *partition_cols).isin(partition_keys)
        if not self.sorted_by:
            return in_partitions
        periods = groupby(stats, lambda row: self.period and row.period)
        ranges = (
            col(self.sorted_by).between(*self._ends(df, group)) for _, group in periods
        )
        # Keep partition and data filters separate, as Spark cannot prune on a mixed predicate.
        return in_partitions & reduce(or_, ranges)

    def onward(self, df: DataFrame) -> Column:
        """Build a scan filter for each bucket of `df`, from its earliest period onward."""
        earliest_by_bucket = {
            self.bucket and row.bucket: row for row in self._extents(df)[::-1]
        }
        predicate = lit(False)
        for bucket, earliest in earliest_by_bucket.items():
            in_bucket = col("bucket") == bucket if self.bucket else lit(True)
            predicate |= in_bucket & (col("period") >= earliest.period)
        if earliest_by_bucket and self.sorted_by == self.period:
            predicate &= (
                col(self.period) >= self._ends(df, earliest_by_bucket.values())[0]
            )
        return predicate

    def _extents(self, df: DataFrame) -> list[Row]:
        """Collect the min and max sort key, as strings, for each of the few partitions of `df`."""
        sort_key = col(self.sorted_by) if self.sorted_by else lit(0)
        partition_cols = (column.alias(name) for name, column in self.folders().items())
        stats_df = df.groupBy(*partition_cols).agg(
            F.min(sort_key).cast("string").alias("least"),
            F.max(sort_key).cast("string").alias("most"),
        )
        return sorted(stats_df.dropna().collect())

    def _ends(self, df: DataFrame, stats: Iterable[Row]) -> tuple[Column, Column]:
        """Return the overall min and max of `stats` as constants for predicate pushdown."""
        bounds = [bound for row in stats for bound in (row.least, row.most)]
        typed_bounds = lit(bounds).cast(ArrayType(df.schema[self.sorted_by].dataType))
        return array_min(typed_bounds), array_max(typed_bounds)
