"""Resolve dataset requests into each basket's ticker universe and minute-data date chunks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    day,
    explode,
    least,
    lit,
    md5,
    months_between,
    row_number,
    sequence,
    size,
    sort_array,
    substring,
)

from tickloom.config import BARS_PER_DAY, CHUNK_MONTHS
from tickloom.functions.numeric import positive_count_or_default
from tickloom.functions.series import SeriesSpec
from tickloom.operators.skew import lookup_join


def deduplicate_members(basket_members: DataFrame) -> DataFrame:
    """Return the distinct `basket_id, tic` pairs. Symbols are compared exactly."""
    return basket_members.select("basket_id", col("symbol").alias("tic")).distinct()


def bar_targets(baskets: DataFrame, default: int = BARS_PER_DAY) -> DataFrame:
    """Return the target number of bars per day for each basket."""
    target = positive_count_or_default("bars_per_day", default)
    return baskets.select("basket_id", target.alias("bars_per_day"))


def compute_universe_keys(basket_members: DataFrame) -> DataFrame:
    """Return each basket's sorted tickers and a short hash of its symbol list to detect changes."""
    symbol_lists = basket_members.groupBy("basket_id").agg(
        sort_array(collect_list("symbol")).alias("listed")
    )
    return symbol_lists.select(
        "basket_id",
        substring(md5(array_join("listed", ",")), 1, 8).alias("universe_key"),
        size("listed").cast("long").alias("n_listed"),
        array_distinct("listed").alias("tickers"),
    )


def summarize_ticker_universes(basket_members: DataFrame) -> DataFrame:
    """Return `compute_universe_keys` output with the number of baskets that share each key."""
    universes = compute_universe_keys(basket_members)
    key_counts = universes.groupBy("universe_key").agg(count("*").alias("n_sharing"))
    return lookup_join(universes, key_counts, ["universe_key"]).select(
        *universes.columns, "n_sharing"
    )


def split_into_month_chunks(
    baskets: DataFrame, default_months: int = CHUNK_MONTHS
) -> DataFrame:
    """Split each basket's `[start_date, end_date)` into consecutive chunks of whole months.

    Each chunk is measured from its own start, so a day clamped to the end of a short month carries
    forward: January 31 is followed by February 28 and then March 28. This is computed as a running
    minimum of the day of month over the month offsets from `start_date`.
    """
    span_months = ceil(months_between("end_date", "start_date")).cast("int") + 1
    chunk_months = least(
        positive_count_or_default("chunk_months", default_months), span_months
    )
    boundaries = SeriesSpec(("basket_id",), "offset")
    offset_date = add_months("start_date", "offset")
    day_adjustment = day(offset_date) - F.min(day(offset_date)).over(boundaries.running)
    return (
        baskets.filter(col("end_date") > col("start_date"))
        .withColumn("offset", explode(sequence(lit(0), span_months, chunk_months)))
        .withColumn("chunk_start", date_sub(offset_date, day_adjustment))
        .filter(col("chunk_start") < col("end_date"))
        .select(
            "basket_id",
            row_number().over(boundaries.ordered).alias("chunk_no"),
            "chunk_start",
            coalesce(boundaries.following("chunk_start"), "end_date").alias(
                "chunk_end"
            ),
        )
    )
