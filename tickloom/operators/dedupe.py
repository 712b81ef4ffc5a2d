"""Deduplicate records to one row per key.

Uses hash aggregates rather than ranking windows, so partial aggregation removes any number of
duplicates before the shuffle. Rows that tie on the key and the order column must be identical.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order_col: str = "fetched_at"
) -> DataFrame:
    """Return the full row with the lowest `order_col` per key, preserving its null values."""
    return _deduplicate(df, keys, order_col, F.min, min_by)


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_col: str = "fetched_at"
) -> DataFrame:
    """Return the full row with the highest `order_col` per key, preserving its null values."""
    return _deduplicate(df, keys, order_col, F.max, max_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    order_agg: Callable[[str], Column],
    value_agg: Callable[[str, str], Column],
) -> DataFrame:
    value_exprs = [
        value_agg(c, order_col).alias(c)
        for c in df.columns
        if c not in (*keys, order_col)
    ]
    return (
        df.groupBy(*keys)
        .agg(order_agg(order_col).alias(order_col), *value_exprs)
        .select(*df.columns)
    )
