"""Clean and deduplicate raw minute bars to one row per basket, ticker and session minute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, when

from tickloom.config import MINUTE_FIELDS, NEW_YORK_SESSION, TradingSession
from tickloom.functions.market_time import (
    is_session_minute,
    start_of_day,
    to_local_time,
)
from tickloom.functions.numeric import non_negative_or_null
from tickloom.operators.dedupe import keep_earliest

MINUTE_KEY = ("basket_id", "timestamp", "tic")

# About 50 MB as a hash table.
MAX_BROADCAST_REQUESTS = 500_000


def select_requested(
    raw: DataFrame,
    requests: DataFrame,
    max_requests: int,
    start_col: str = "start_date",
    end_col: str = "end_date",
) -> DataFrame:
    """Return the raw rows that match a request, with invalid measures set to null.

    `requests` has `basket_id`, `tic` and date ranges, which must use the time zone of `raw` and
    not overlap for a ticker. Its columns are added to the output. It is broadcast if `max_requests`,
    an upper bound on its row count, is small enough. Otherwise the downloads are deduplicated first,
    which limits each ticker to one row per calendar minute in the shuffle join.
    """
    cleaned = raw.select(
        "basket_id",
        "timestamp",
        col("symbol").alias("tic"),
        *(non_negative_or_null(field).alias(field) for field in MINUTE_FIELDS),
        "fetched_at",
    )
    request_ranges = requests.withColumns(
        {"_from": start_of_day(start_col), "_until": start_of_day(end_col)}
    )
    if max_requests <= MAX_BROADCAST_REQUESTS:
        request_ranges = broadcast(request_ranges)
    else:
        cleaned = merge_downloads(cleaned)
    return (
        cleaned.join(request_ranges, ["basket_id", "tic"])
        .filter((col("timestamp") >= col("_from")) & (col("timestamp") < col("_until")))
        .select(
            *cleaned.columns, *(c for c in requests.columns if c not in cleaned.columns)
        )
    )


def merge_downloads(df: DataFrame) -> DataFrame:
    """Keep the earliest fetch of each bar, keyed on all columns but the measures and `fetched_at`."""
    return keep_earliest(
        df, [c for c in df.columns if c not in (*MINUTE_FIELDS, "fetched_at")]
    )


def to_exchange_time(
    df: DataFrame, session: TradingSession = NEW_YORK_SESSION
) -> DataFrame:
    """Convert `timestamp` from UTC to the exchange's local time, accounting for daylight saving."""
    return df.withColumn("timestamp", to_local_time("timestamp", session.zone))


def filter_session(
    df: DataFrame, session: TradingSession = NEW_YORK_SESSION
) -> DataFrame:
    """Keep minute-aligned local timestamps within regular hours. No holiday calendar is applied."""
    # A plain filter would be pushed below the time zone conversion and repeat it for every comparison.
    in_session_array = when(is_session_minute("timestamp", session), array("timestamp"))
    return df.withColumn("timestamp", explode(in_session_array))


def select_regular_hours(
    df: DataFrame, session: TradingSession = NEW_YORK_SESSION
) -> DataFrame:
    """Convert timestamps from UTC to exchange time and keep the rows that fall on a session minute."""
    return filter_session(to_exchange_time(df, session), session)


def session_minutes(
    df: DataFrame, session: TradingSession = NEW_YORK_SESSION
) -> DataFrame:
    """Return the deduplicated regular-hours rows from `select_requested`, in exchange time.

    Deduplication comes last so that the optimizer can skip it for queries that ignore duplicates.
    """
    return merge_downloads(select_regular_hours(df, session))
