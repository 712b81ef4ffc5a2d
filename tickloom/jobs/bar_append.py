"""Extend a stored bar table under frozen thresholds, so that old boundaries never move."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, try_divide

from tickloom.functions.market_time import timestamp_literal
from tickloom.functions.numeric import MONEY_TYPE
from tickloom.jobs.reports import write_reports
from tickloom.operators.align import expand_runs, build_minute_runs
from tickloom.operators.bar_cuts import (
    assign_bar_ids,
    compute_bar_threshold,
    compute_basket_dollar_volume,
)
from tickloom.operators.bars import (
    BAR_KEY,
    TICKER_BAR_KEY,
    TIME_COLUMNS,
    attach_bar_ids,
    bar_ohlcv,
    compute_bar_spans,
    compute_bar_times,
    candle_aggregates,
)
from tickloom.operators.minutes import MINUTE_KEY
from tickloom.operators.skew import lookup_join
from tickloom.sources.layout import Layout
from tickloom.sources.store import Store, Table
from tickloom.sources.tables import LandingZone
from tickloom.workspace import checkpoint_dataframe, materialize

BARS = Table(
    "bars",
    BAR_KEY,
    """basket_id bigint, bar_id bigint, tic string, start_time timestamp_ntz,
    end_time timestamp_ntz, duration bigint, open double, high double, low double, close double,
    volume double, trade_count bigint, vwap double, vol_price double""",
)
# Where each basket stands: `bar_id` is its last bar, which is still open.
PROGRESS = Table(
    "progress",
    ("basket_id",),
    f"""basket_id bigint, threshold bigint, running_value {MONEY_TYPE}, bar_id bigint,
    last_minute timestamp_ntz""",
)
# Each ticker's filled prices in that last minute, which its next idle minutes repeat.
LAST_PRICES = Table(
    "last_prices",
    ("basket_id",),
    """basket_id bigint, tic string, timestamp timestamp_ntz, open double, high double, low double,
    close double, vwap double""",
)

# The minutes that are in a bar or among the late ones, which tells a late row from a refetched one.
PROCESSED_MINUTES = Table(
    "counted_minutes",
    MINUTE_KEY,
    "basket_id bigint, timestamp timestamp_ntz, tic string",
    Layout(period="timestamp", sorted_by="timestamp"),
)
LATE_MINUTES = Table(
    "late_minutes",
    MINUTE_KEY,
    f"{PROCESSED_MINUTES.schema}, volume double, vwap double, fetched_at timestamp_ntz",
)
# The requests whose past has been read, so that only their newer downloads are of interest.
PROCESSED_REQUESTS = Table(
    "served_requests",
    ("basket_id",),
    "basket_id bigint, tic string, start_date date, end_date date",
)


def append_sessions(landing: LandingZone, store: Store, output: str) -> None:
    """Align and append what has landed since the last run.

    A basket's bars end at its last observed minute, so the rest of that session can still follow.
    A minute that lands behind that point would move closed bars. It goes to the report
    `late_minutes` instead, which holds those of all runs, so every minute is in a bar or in there.
    That includes rows that land with an old `fetched_at`, and the past of a newly listed ticker.
    """
    raw = landing.table("minute_bars")
    ranges = landing.table("baskets").select("basket_id", "start_date", "end_date")
    requests = landing.members().join(ranges, "basket_id")
    served = store.read(PROCESSED_REQUESTS)
    differences = requests.subtract(served).union(served.subtract(requests))
    changed = materialize(differences.select("basket_id").distinct())
    landed = materialize(
        _get_unprocessed_minutes(landing, raw, ranges, changed, store.notes)
    )
    if latest := landed.agg(F.max("fetched_at").cast("string")).first()[0]:
        store.notes.update(
            fetched_until=latest, n_earlier_rows=_count_fetched_before(raw, latest)
        )

    uncounted = landed.join(
        store.lookup(PROCESSED_MINUTES, landed), list(MINUTE_KEY), "left_anti"
    )
    uncounted = materialize(uncounted.join(store.read(PROGRESS), "basket_id", "left"))
    store.append(LATE_MINUTES, uncounted.filter(~_is_new()))

    fresh = uncounted.filter(_is_new())
    ends = fresh.groupBy("basket_id").agg(F.max("timestamp").alias("last_observed"))
    seeded = fresh.unionByName(store.read(LAST_PRICES), allowMissingColumns=True)
    runs = build_minute_runs(seeded, session=landing.session)
    observed = (
        lookup_join(runs, ends, ["basket_id"])
        .filter(col("timestamp") <= col("last_observed"))
        .withColumn("until", least("until", "last_observed"))
    )
    _stage_bars(
        store,
        expand_runs(checkpoint_dataframe(observed.select(*runs.columns))),
        landing.bar_targets(),
    )
    # A basket that has traded too little for a threshold is read whole again next time.
    started = store.read(PROGRESS).select("basket_id")
    store.append(PROCESSED_MINUTES, uncounted.join(started, "basket_id", "left_semi"))
    store.retire(PROCESSED_REQUESTS, changed)
    store.append(
        PROCESSED_REQUESTS, requests.join(changed.intersect(started), "basket_id")
    )
    store.commit()
    write_reports(output, late_minutes=store.read(LATE_MINUTES))


def append_bars(
    store: Store, panel: DataFrame, targets: DataFrame | None = None
) -> None:
    """Add the cells of an aligned panel that come after their basket's last stored minute.

    The open bar may grow and new bars follow; closed bars are not written again. A basket that is
    new to the store needs a row in `targets`, and has its threshold frozen on these cells.
    """
    _stage_bars(store, panel, targets)
    store.commit()


def read_bars(store: Store) -> DataFrame:
    """The stored bars with their basket's threshold."""
    thresholds = store.read(PROGRESS).select("basket_id", "threshold")
    return store.read(BARS).drop("vol_price").join(thresholds, "basket_id")


def _get_unprocessed_minutes(
    landing: LandingZone,
    raw: DataFrame,
    ranges: DataFrame,
    changed: DataFrame,
    notes: dict,
) -> DataFrame:
    """The minutes fetched since the last run, and all minutes of the `changed` baskets.

    If the rows fetched before that run are not as many as they were then, all minutes are read.
    """
    since = notes.get("fetched_until")
    if since is None or _count_fetched_before(raw, since) != notes.get(
        "n_earlier_rows"
    ):
        return landing.session_minutes(raw, ranges)
    recent = raw.filter(col("fetched_at") >= timestamp_literal(since))
    continued = landing.session_minutes(
        recent, ranges.join(changed, "basket_id", "left_anti")
    )
    return continued.unionByName(
        landing.session_minutes(raw, ranges.join(changed, "basket_id"))
    )


def _count_fetched_before(raw: DataFrame, time: str) -> int:
    """As a difference, this takes the old files' rows from their footers."""
    return (
        raw.count() - raw.filter(col("fetched_at") >= timestamp_literal(time)).count()
    )


def _stage_bars(store: Store, panel: DataFrame, targets: DataFrame | None) -> None:
    progress = store.read(PROGRESS)
    values = compute_basket_dollar_volume(panel)
    states = progress.withColumnRenamed("running_value", "carried").drop("bar_id")
    if targets is not None:
        newcomers = compute_bar_threshold(
            values, targets.join(progress, "basket_id", "left_anti")
        )
        frozen = newcomers.filter("usable").select("basket_id", "threshold")
        states = states.unionByName(frozen, allowMissingColumns=True)
    bar_ids = materialize(
        assign_bar_ids(values.join(states, "basket_id").filter(_is_new()))
    )

    reopened = progress.join(
        bar_ids.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi"
    )
    earlier_parts = store.read(BARS).join(reopened, list(BAR_KEY), "left_semi")
    spans = compute_bar_spans(bar_ids)
    later_parts = bar_ohlcv(attach_bar_ids(panel, spans)).select(*earlier_parts.columns)
    # Times belong to the bar, also for a ticker that has only one of its two parts.
    earlier_times = earlier_parts.select(*BAR_KEY, *TIME_COLUMNS).distinct()
    times = compute_bar_times(
        earlier_times.union(spans.select(*BAR_KEY, *TIME_COLUMNS))
    )
    store.retire(BARS, reopened)
    store.append(
        BARS,
        _merge_partial_bars(earlier_parts.union(later_parts)).join(
            times, list(BAR_KEY)
        ),
    )
    advanced = store.upsert(
        PROGRESS,
        bar_ids.groupBy("basket_id", "threshold").agg(
            F.max("running_value").alias("running_value"),
            F.max("bar_id").alias("bar_id"),
            F.max("timestamp").alias("last_minute"),
        ),
    )
    ends = advanced.select("basket_id", col("last_minute").alias("timestamp"))
    store.upsert(LAST_PRICES, panel.join(ends, ends.columns, "left_semi"))


def _is_new() -> Column:
    return col("last_minute").isNull() | (col("timestamp") > col("last_minute"))


def _merge_partial_bars(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*TICKER_BAR_KEY).agg(
        *candle_aggregates(order="start_time"),
        *(F.sum(c).alias(c) for c in ("trade_count", "vol_price")),
        try_divide(F.sum("vol_price"), F.sum("volume")).alias("vwap"),
    )
