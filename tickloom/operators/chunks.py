"""Split each basket's minute bars into month-based chunks that are aligned and filled independently.

The chunk key includes a hash of the basket's ticker list, so changing the list creates new chunks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    least,
    to_date,
    xxhash64,
)

from tickloom.config import NEW_YORK_SESSION, PRICE_FIELDS, TradingSession
from tickloom.functions.market_time import timestamp_literal
from tickloom.functions.numeric import or_zero
from tickloom.operators.align import build_observed_runs
from tickloom.operators.audits import null_audit
from tickloom.operators.minutes import (
    merge_downloads,
    select_regular_hours,
    select_requested,
)
from tickloom.operators.requests import split_into_month_chunks, compute_universe_keys
from tickloom.operators.skew import repartition_for_windows
from tickloom.workspace import materialize

CHUNK_KEY = ["basket_id", "universe_key", "chunk_start", "chunk_end"]

# Maximum number of chunk keys to broadcast.
MAX_BROADCAST_CHUNKS = 500_000
# Maximum rows per basket and ticker to send to one task without deduplicating first.
MAX_UNMERGED_ROWS = 1_000_000


def plan_chunks(baskets: DataFrame, basket_members: DataFrame) -> DataFrame:
    """Return the chunk keys for all dataset requests."""
    chunks = split_into_month_chunks(baskets).join(
        compute_universe_keys(basket_members), "basket_id", "left"
    )
    return chunks.fillna("", ["universe_key"]).select(*CHUNK_KEY)


def select_chunk_minutes(
    raw: DataFrame,
    members: DataFrame,
    chunks: DataFrame,
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Return deduplicated session bars whose local date falls in `chunks`, with their chunk key."""
    return merge_downloads(_select_chunk_downloads(raw, members, chunks, session))


def chunk_runs(
    raw: DataFrame,
    members: DataFrame,
    chunks: DataFrame,
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Apply `build_observed_runs` to the rows of `select_chunk_minutes`, filling within each chunk.

    This needs one shuffle. If duplicates could overload a task, an extra shuffle removes them first.
    """
    ticker_counts = raw.groupBy("basket_id", "symbol").count()
    n_rows, max_ticker_rows = ticker_counts.agg(
        or_zero(F.sum("count")), or_zero(F.max("count"))
    ).first()
    downloads = _select_chunk_downloads(raw, members, chunks, session)
    if max_ticker_rows > MAX_UNMERGED_ROWS:
        downloads = merge_downloads(downloads)
    return build_observed_runs(
        repartition_for_windows(downloads, [*CHUNK_KEY, "tic"], n_rows),
        CHUNK_KEY,
        session,
    )


def filter_to_chunks(df: DataFrame, chunks: DataFrame) -> DataFrame:
    """Filter `df` to `chunks`, broadcasting the keys to avoid a shuffle unless there are too many."""
    keys = chunks.select(*CHUNK_KEY)
    if not (n_chunks := keys.count()):
        return df.limit(0)
    if n_chunks <= MAX_BROADCAST_CHUNKS:
        keys = broadcast(keys)
    return df.join(keys, CHUNK_KEY, "left_semi")


def summarize_chunks(
    minutes: DataFrame,
    new_since: str | None = None,
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Compute each chunk's post-alignment statistics from its sparse minute bars or runs.

    A chunk is `valid` if no nulls remain after filling. `fingerprint` identifies its source
    fetches, and `new_rows` counts the rows fetched at or after `new_since`.
    """
    ticker_stats = minutes.groupBy(*CHUNK_KEY, "tic").agg(
        (least(*map(count, PRICE_FIELDS)) > 0).alias("fillable"),
        F.sum("volume").alias("volume"),
        bit_xor(xxhash64("tic", "timestamp", "fetched_at")).alias("fingerprint"),
        count_if(col("fetched_at") >= timestamp_literal(new_since)).alias("new_rows"),
    )
    chunk_stats = ticker_stats.groupBy(*CHUNK_KEY).agg(
        count("*").alias("n_tickers"),
        bool_and("fillable").alias("valid"),
        or_zero(F.sum("volume")).alias("volume"),
        bit_xor("fingerprint").alias("fingerprint"),
        F.sum("new_rows").alias("new_rows"),
    )
    day_counts = minutes.groupBy(*CHUNK_KEY).agg(
        count_distinct(to_date("timestamp")).alias("n_days")
    )
    n_rows = col("n_tickers") * col("n_days") * session.n_minutes
    return chunk_stats.join(day_counts, CHUNK_KEY).withColumn("n_rows", n_rows)


def find_unfillable_fields(
    minutes: DataFrame, session: TradingSession = NEW_YORK_SESSION
) -> DataFrame:
    """Return the tickers and fields that make chunks invalid, with their null counts."""
    audit = null_audit(minutes, keys=CHUNK_KEY, session=session)
    return audit.filter(col("n_null") > 0).select(*CHUNK_KEY, "tic", "field", "n_null")


def _select_chunk_downloads(
    raw: DataFrame, members: DataFrame, chunks: DataFrame, session: TradingSession
) -> DataFrame:
    requests = materialize(members.join(chunks, "basket_id"))
    session_bars = select_regular_hours(raw, session)
    bound_cols = ("chunk_start", "chunk_end")
    return select_requested(session_bars, requests, requests.count(), *bound_cols)
