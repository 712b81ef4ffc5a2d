"""Join and window helpers that limit task size under key skew or row fan-out."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Only the most frequent keys are salted, which bounds the broadcast size. Any key beyond this
# limit has less than 0.1% of the rows and is joined unsalted.
MAX_SALTED_KEYS = 1000
MAX_SALT_BUCKETS = 4096
SALT_COLUMN = "_slice"

# A task can hold this many rows in several sorts at once without spilling.
ROWS_PER_TASK = 200_000

_UNBOUNDED_PARTITIONS = 1 << 24


def repartition_for_windows(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions for window functions over `n_rows` rows.

    Adaptive query execution (AQE) sizes tasks by compressed input size, which is a poor estimate of
    the rows that chained window functions hold in memory.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *keys)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate while allowing Spark to split skewed partitions.

    AQE splits a skewed join only if both sides come directly from a shuffle, but an aggregate on
    the join key would reuse its existing partitioning. Coalescing without reducing the partition
    count moves no data, but makes the planner treat that partitioning as unknown.
    """
    return df.join(lookup.coalesce(_UNBOUNDED_PARTITIONS), list(on), how)


def fan_out_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_rows: int = 256
) -> DataFrame:
    """Inner join `left` to `right`, salting hot keys to spread the fan-out across tasks.

    Typical uses join a basket's dates to each of its tickers, or a ticker's history to each basket
    that contains it. AQE sizes tasks by their input and cannot detect that a small input fans out,
    so hot keys in `left` are split into salt buckets, each with a copy of the matching `right`
    rows. The result is the same as a plain join.
    """
    salted, replicated = salt_hot_keys(left, right, on, slice_rows)
    return salted.join(replicated, [*on, SALT_COLUMN]).drop(SALT_COLUMN)


def salt_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to `left`, and replicate `right` rows across their key's salt buckets."""
    hot_keys = (
        left.groupBy(*on)
        .agg(ceil(count("*") / slice_rows).alias("_slices"))
        .filter(col("_slices") > 1)
        .orderBy(desc("_slices"), *on)
        .limit(MAX_SALTED_KEYS)
    )
    n_buckets = least(coalesce("_slices", lit(1)), lit(MAX_SALT_BUCKETS))
    salted = left.join(broadcast(hot_keys), list(on), "left").select(
        *left.columns, pmod(xxhash64(*left.columns), n_buckets).alias(SALT_COLUMN)
    )
    replicated = right.join(broadcast(hot_keys), list(on), "left").select(
        *right.columns, explode(sequence(lit(0), n_buckets - 1)).alias(SALT_COLUMN)
    )
    return salted, replicated
