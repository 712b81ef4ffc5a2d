"""Streaming jobs over the minute bar feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    get,
    getbit,
    inline,
    lit,
    max_by,
    sequence,
    shiftright,
    size,
    struct,
    to_date,
    when,
)

from tickloom.functions.market_time import (
    minute_of_session,
    minute_interval,
    session_open,
)
from tickloom.functions.numeric import MONEY_TYPE, traded_value
from tickloom.operators.bar_cuts import assign_bar_ids, compute_basket_dollar_volume
from tickloom.operators.bars import BAR_KEY, compute_bar_spans, build_sparse_bars
from tickloom.operators.minutes import MINUTE_KEY, select_regular_hours
from tickloom.sources.layout import Layout
from tickloom.sources.store import Store, Table
from tickloom.sources.tables import LandingZone
from tickloom.streaming.base import TableStream
from tickloom.workspace import materialize

STREAMING_BAR_THRESHOLD = 10_000_000
MIN_GAP_MINUTES = 15

MINUTE_LAYOUT = Layout(period="timestamp", bucket="basket_id", sorted_by="timestamp")
DATE_LAYOUT = Layout(period="date", sorted_by="date")
BASKET_LAYOUT = Layout(sorted_by="basket_id")

SESSION_MINUTES = Table(
    "session_minutes",
    MINUTE_KEY,
    """basket_id bigint, timestamp timestamp_ntz, tic string, open double, high double, low double,
    close double, volume double, trade_count bigint, vwap double, fetched_at timestamp_ntz""",
    MINUTE_LAYOUT,
)
# The start time of each current bar, and its basket's cumulative traded value before that time.
BAR_STARTS = Table(
    "bar_starts",
    BAR_KEY,
    f"basket_id bigint, bar_id bigint, start_time timestamp_ntz, carried {MONEY_TYPE}",
    BASKET_LAYOUT,
)
# A bitmap per ticker session, with one bit per minute that is set if the minute has a row.
SEEN_MINUTES = Table(
    "seen_minutes",
    ("basket_id", "symbol", "date"),
    "basket_id bigint, symbol string, date date, words array<bigint>",
    DATE_LAYOUT,
)


class SessionMinuteStream(TableStream):
    """Clean and deduplicate session minutes, keeping the earliest fetch even if it arrives late."""

    source = "minute_bars"
    result = SESSION_MINUTES

    def update(self, store: Store, batch: DataFrame) -> None:
        self.merge_minutes(store, batch)

    def merge_minutes(self, store: Store, batch: DataFrame) -> DataFrame:
        """Stage and return the minutes that are new or replace a row with a later `fetched_at`."""
        incoming = self.landing.session_minutes(batch)
        if not store.has(SESSION_MINUTES):
            return store.append(SESSION_MINUTES, incoming)

        incoming = materialize(incoming)
        existing = store.lookup(SESSION_MINUTES, incoming)
        fetch_times = existing.select(*MINUTE_KEY, col("fetched_at").alias("known_at"))
        joined = incoming.join(fetch_times, list(MINUTE_KEY), "left")
        is_new = col("known_at").isNull()
        is_earlier = col("fetched_at") < col("known_at")
        upserts = materialize(joined.filter(is_new | is_earlier))
        store.retire(SESSION_MINUTES, upserts.filter(is_earlier))
        return store.append(SESSION_MINUTES, upserts)


class BasketValueStream(SessionMinuteStream):
    """Track traded value and top ticker per basket and minute, recomputing only changed minutes."""

    result = Table(
        "basket_values",
        ("basket_id", "timestamp"),
        """basket_id bigint, timestamp timestamp_ntz, n_tickers bigint, traded_value double,
        top_tic string""",
        MINUTE_LAYOUT._replace(bucket=None),
    )

    def update(self, store: Store, batch: DataFrame) -> None:
        changed = self.merge_minutes(store, batch)
        keys = self.result.key
        minutes = store.lookup(SESSION_MINUTES, changed, keys).withColumn(
            "value", traded_value()
        )
        top_ticker = F.min(struct((-col("value")).alias("shortfall"), "tic"))["tic"]
        totals = minutes.groupBy(*keys).agg(
            count("*").alias("n_tickers"),
            F.sum("value").alias("traded_value"),
            when(F.sum("value") > 0, top_ticker).alias("top_tic"),
        )
        store.upsert(self.result, totals)


class ValueBarStream(SessionMinuteStream):
    """Build value bars incrementally using a fixed threshold.

    A late-arriving minute shifts all subsequent bar boundaries, so its basket is recomputed from
    the last bar that starts before that minute. Earlier bars are unchanged.
    """

    result = Table(
        "value_bars",
        BAR_KEY,
        """basket_id bigint, bar_id bigint, tic string, start_time timestamp_ntz,
        end_time timestamp_ntz, open double, high double, low double, close double,
        volume double""",
        BASKET_LAYOUT,
    )

    def __init__(
        self,
        landing: LandingZone,
        folder: str,
        files_per_batch: int | None = None,
        threshold: int = STREAMING_BAR_THRESHOLD,
    ):
        if threshold < 1:
            raise ValueError("the threshold must be at least 1")
        super().__init__(landing, folder, files_per_batch)
        self.threshold = threshold

    def describe(self) -> str:
        return f"{self.result.name} with threshold {self.threshold}"

    def update(self, store: Store, batch: DataFrame) -> None:
        is_first_batch = not store.has(SESSION_MINUTES)
        changed = self.merge_minutes(store, batch)
        bar_starts = store.lookup(BAR_STARTS, changed, ["basket_id"])
        restarts = materialize(self._restart_points(changed, bar_starts))
        minutes = (
            changed
            if is_first_batch
            else materialize(self.minutes_from(store, restarts))
        )
        offsets = restarts.select(
            "basket_id", "carried", lit(self.threshold).alias("threshold")
        )
        bar_ids = materialize(
            assign_bar_ids(
                compute_basket_dollar_volume(minutes).join(offsets, "basket_id")
            )
        )

        stale = bar_starts.join(
            restarts.select("basket_id", "restart_time"), "basket_id"
        ).filter(col("start_time") >= col("restart_time"))
        store.retire(self.result, stale)
        store.retire(BAR_STARTS, stale)
        store.append(
            self.result, build_sparse_bars(minutes, compute_bar_spans(bar_ids))
        )
        store.append(
            BAR_STARTS,
            bar_ids.groupBy(*BAR_KEY).agg(
                F.min("timestamp").alias("start_time"),
                F.min(col("running_value") - col("traded_value")).alias("carried"),
            ),
        )

    @staticmethod
    def minutes_from(store: Store, restarts: DataFrame) -> DataFrame:
        """Read each basket's stored minutes at or after its `restart_time`."""
        read_filter = MINUTE_LAYOUT.onward(
            restarts.withColumnRenamed("restart_time", "timestamp")
        )
        stored = store.read(SESSION_MINUTES, read_filter)
        is_in_range = col("timestamp") >= col("restart_time")
        return (
            stored.join(restarts, "basket_id")
            .filter(is_in_range)
            .select(*stored.columns)
        )

    @staticmethod
    def _restart_points(changed: DataFrame, bar_starts: DataFrame) -> DataFrame:
        """Return each changed basket's restart time and the cumulative traded value before it."""
        first_changes = changed.groupBy("basket_id").agg(
            F.min("timestamp").alias("changed_at")
        )
        unaffected_start = when(
            col("start_time") < col("changed_at"), col("start_time")
        )
        return (
            first_changes.join(bar_starts, "basket_id", "left")
            .groupBy("basket_id")
            .agg(
                coalesce(F.max(unaffected_start), F.min("changed_at")).alias(
                    "restart_time"
                ),
                max_by("carried", unaffected_start).alias("carried"),
            )
        )


class FeedGapStream(TableStream):
    """Detect gaps in a ticker's session, which alignment would mask by forward-filling prices."""

    source = "minute_bars"
    result = Table(
        "feed_gaps",
        SEEN_MINUTES.key,
        """basket_id bigint, symbol string, date date, last_seen timestamp_ntz,
        next_seen timestamp_ntz, n_missing bigint""",
        DATE_LAYOUT,
    )

    def __init__(
        self,
        landing: LandingZone,
        folder: str,
        files_per_batch: int | None = None,
        shortest_gap: int = MIN_GAP_MINUTES,
    ):
        super().__init__(landing, folder, files_per_batch)
        self.shortest_gap = shortest_gap

    def describe(self) -> str:
        return f"{self.result.name} from {self.shortest_gap} minutes"

    def _mark_seen(self, store: Store, batch: DataFrame) -> DataFrame:
        """Stage and return the updated minute bitmaps for the sessions in the batch."""
        session = self.landing.session
        word_indices = range((session.n_minutes + 63) // 64)
        word_idx = shiftright("minute", 6)
        mask = expr("shiftleft(1L, minute % 64)")
        words = array(
            *(bit_or(when(word_idx == i, mask).otherwise(0)) for i in word_indices)
        )
        incoming = materialize(
            select_regular_hours(batch, session)
            .withColumn("minute", minute_of_session("timestamp", session).cast("int"))
            .groupBy("basket_id", "symbol", to_date("timestamp").alias("date"))
            .agg(words.alias("words"))
        )
        merged = (
            incoming.unionByName(store.lookup(SEEN_MINUTES, incoming))
            .groupBy(*SEEN_MINUTES.key)
            .agg(array(*(bit_or(col("words")[i]) for i in word_indices)).alias("words"))
        )
        return store.upsert(SEEN_MINUTES, merged)

    def update(self, store: Store, batch: DataFrame) -> None:
        def was_seen(minute: Column) -> Column:
            return getbit(get("words", shiftright(minute, 6)), minute % 64) == 1

        all_minutes = sequence(lit(0), lit(self.landing.session.n_minutes - 1))
        sessions = self._mark_seen(store, batch).withColumn(
            "seen", F.filter(all_minutes, was_seen)
        )
        adjacent_pairs = arrays_zip(
            col("seen").alias("before"), F.slice("seen", 2, size("seen")).alias("after")
        )
        open_time = session_open("date", self.landing.session)
        gaps = (
            sessions.select(*self.result.key, inline(adjacent_pairs))
            .withColumn("n_missing", col("after") - col("before") - 1)
            .filter(col("n_missing") >= self.shortest_gap)
            .withColumn("last_seen", open_time + minute_interval(1) * col("before"))
            .withColumn("next_seen", open_time + minute_interval(1) * col("after"))
        )
        store.retire(self.result, sessions)
        store.append(self.result, gaps)
