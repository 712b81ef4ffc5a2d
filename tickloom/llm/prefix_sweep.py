"""A sort-merge range join of keys to their matching prefixes, using only built-in functions.

In sorted order, the keys with a common prefix form one interval, and these intervals nest. A single
sweep over the keys and interval endpoints, with a stack of open intervals, finds all matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    explode,
    get,
    last,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# Positions are hex strings. These two sentinels sort before and after every hex digit.
_BEFORE_ALL, _AFTER_ALL = "!", "~"
_SAMPLES_PER_RANGE = 20


def with_active_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add `stack`: the `entry` of every `prefix` that the row's `key` starts with, shortest first.

    Rows of `probes` and values of `prefix` must be distinct, and no key or prefix may be null.

    The sweep runs over range partitions of roughly equal row count, which may split a hot key. An
    interval is reopened in every partition it overlaps, so partitions are processed independently.
    """
    position = concat_ws(_BEFORE_ALL, F.hex("key"), xxhash64(*probes.columns))
    points = probes.select(struct("*").alias("probe"), position.alias("position"))
    intervals = prefixes.select("entry", F.hex("prefix").alias("position"))
    boundaries = _sample_range_boundaries(
        points.select("position").union(intervals.select("position"))
    )

    start = col("position")
    end = concat("position", lit(_AFTER_ALL))
    range_id = explode(
        sequence(
            _range_partition_id(start, boundaries), _range_partition_id(end, boundaries)
        )
    )
    pushes = intervals.select(
        range_id.alias("range"), "position", lit(1).alias("step"), "entry"
    )
    pops = intervals.select(_range_partition_id(end, boundaries), end, lit(-1), "entry")
    endpoints = pushes.union(pops)

    running_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = zeroifnull(F.sum("step").over(running_window)).alias("depth")
    max_depth = endpoints.select(depth).agg(F.max("depth")).first()[0] or 1
    slots = [
        last(when((col("step") == 1) & (col("depth") == level), col("entry")), True)
        for level in range(1, max_depth + 1)
    ]
    stack = F.slice(
        array(*(slot.over(running_window) for slot in slots)),
        1,
        col("depth").cast("int"),
    )
    return (
        points.withColumn("range", _range_partition_id(start, boundaries))
        .unionByName(endpoints, allowMissingColumns=True)
        .select("*", depth)
        .select("probe", stack.alias("stack"))
        .filter(col("probe").isNotNull())
        .select("probe.*", "stack")
    )


def _sample_range_boundaries(positions: DataFrame) -> list[str]:
    """Estimate boundaries that give one range per shuffle partition, from a bounded sample."""
    n_ranges = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = positions.orderBy(xxhash64("position")).head(n_ranges * _SAMPLES_PER_RANGE)
    return sorted(row.position for row in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _range_partition_id(position: Column, boundaries: list[str]) -> Column:
    """Count the boundaries at or before `position`, using binary search."""
    boundary_array = split(lit(" ".join([*boundaries, _AFTER_ALL * 2])), " ")
    strides = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda count, stride: when(
            get(boundary_array, count + stride - 1) <= position, count + stride
        ).otherwise(count),
    )
