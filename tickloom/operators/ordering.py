"""Row numbers, ranks and medians from a range-partitioned sort.

A window would put each group into one task, and Spark's `median` would hold it in memory. Range
partitioning lets a large group span multiple partitions.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
)

from tickloom.operators.skew import lookup_join
from tickloom.workspace import checkpoint_dataframe

# `monotonically_increasing_id` uses this many low bits for the row offset, below the partition ID.
_OFFSET_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str = "row_index"
) -> DataFrame:
    """Sort `df` and add a consecutive, zero-based row index as the first column.

    The sorted rows are checkpointed because recomputing the sort would change the partition bounds.
    Only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumn(index_col, monotonically_increasing_id())
    )
    partition_id = shiftright(index_col, _OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_sizes = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = from_json(
        lit(str(list(accumulate(partition_sizes, initial=0)))), "array<bigint>"
    )
    index = get(offsets, partition_id) + col(index_col) % (1 << _OFFSET_BITS)
    return sorted_df.select(index.alias(index_col), *df.columns)


def with_rank(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add `group_size` and `rank`: 1 plus the number of rows in the group with a higher `value_col`.

    Null values get a null rank and do not affect other ranks.
    """
    indexed = _index_groups(df, keys, desc_nulls_last(value_col))
    tie_starts = indexed.groupBy("_group", value_col).agg(
        F.min("_index").alias("_tie_start")
    )
    group_stats = indexed.groupBy("_group").agg(
        F.min("_index").alias("_group_start"), count("*").alias("group_size")
    )
    rank = col("_tie_start") - col("_group_start") + 1
    joined = lookup_join(
        lookup_join(indexed, group_stats, ["_group"]),
        tie_starts,
        ["_group", value_col],
        "left",
    )
    return joined.select(*df.columns, "group_size", rank.alias("rank"))


def summarize_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    build_aggregates: Callable[[Column], list[Column]],
) -> DataFrame:
    """Aggregate by `keys`, passing the exact median of non-null `value_col` to `build_aggregates`."""
    indexed = _index_groups(df, keys, col(value_col))
    non_null_index = when(col(value_col).isNotNull(), col("_index"))
    endpoint_sums = indexed.groupBy("_group").agg(
        (F.min(non_null_index) + F.max(non_null_index)).alias("_ends")
    )
    is_median_row = F.abs(2 * col("_index") - col("_ends")) <= 1
    median = avg(when(is_median_row, col(value_col)))
    return (
        lookup_join(indexed, endpoint_sums, ["_group"])
        .groupBy(*keys)
        .agg(*build_aggregates(median))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `row_rank`.

    Spark applies the limit before and after the shuffle, so no task receives a large group in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("row_rank", rank).filter(col("row_rank") <= n)


def head_tail(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 5
) -> DataFrame:
    """Return each group's first and last `n` rows, with their `side` and `row_rank` from that end."""
    head = top_n_per_group(df, keys, order_by, n).withColumn("side", lit("head"))
    tail = top_n_per_group(df, keys, [desc(c) for c in order_by], n).withColumn(
        "side", lit("tail")
    )
    non_key_cols = [c for c in df.columns if c not in keys]
    return head.unionByName(tail).select(*keys, "side", "row_rank", *non_key_cols)


def _index_groups(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Add the row index `_index` and `_group`, a struct of the keys that makes joins null-safe."""
    return with_row_index(df, [*keys, order_by], "_index").withColumn(
        "_group", struct(*keys)
    )
