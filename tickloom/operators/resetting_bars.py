"""Classic value bars, where the running total resets to 0 after each bar.

Each boundary depends on the previous one, which a window function cannot express. Each task instead
scans its baskets' per-minute totals in Arrow batches, keeping two integers of state.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from tickloom.functions.series import SeriesSpec
from tickloom.operators.bars import time_aggregates
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

# Traded values have four decimal places, so scaling by this factor gives exact integers.
_UNITS_PER_DOLLAR = 10_000


def build_resetting_value_bars(minute_values: DataFrame) -> DataFrame:
    """Build bars from per-minute rows with a `traded_value` and their basket's `threshold`.

    The minute that reaches the threshold closes its bar, and the excess is not carried over. Any
    trailing minutes form a partial bar with `complete` set to false.
    """
    series = SeriesSpec(("basket_id",), "timestamp")
    minutes = minute_values.select(
        "basket_id", "timestamp", "traded_value", "threshold"
    )
    sorted_minutes = minutes.withColumns(
        {
            "is_first": series.position() == 0,
            "units": (least("traded_value", "threshold") * _UNITS_PER_DOLLAR).cast(
                "long"
            ),
            "limit": col("threshold") * _UNITS_PER_DOLLAR,
        }
    ).sortWithinPartitions("basket_id", "timestamp")
    numbered = sorted_minutes.mapInArrow(
        _number_bars, f"{minutes.schema.toDDL()}, bar_no bigint"
    )
    return numbered.groupBy("basket_id", "bar_no").agg(
        *time_aggregates(),
        F.sum("traded_value").alias("traded_value"),
        (F.sum("traded_value") >= F.max("threshold")).alias("complete"),
    )


def _number_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    input_cols = ["is_first", "units", "limit"]
    running_total = bar_no = 0
    for batch in batches:
        bar_numbers = []
        columns = (
            batch[name].to_numpy(zero_copy_only=False).tolist() for name in input_cols
        )
        for is_first, units, limit in zip(*columns):
            if is_first:
                running_total = bar_no = 0
            bar_numbers.append(bar_no)
            running_total += units
            if running_total >= limit:
                running_total, bar_no = 0, bar_no + 1
        yield batch.drop_columns(input_cols).append_column(
            "bar_no", pa.array(bar_numbers, pa.int64())
        )
