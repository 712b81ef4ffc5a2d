"""Align sparse minute bars to a dense session grid.

To avoid joining against the grid, nulls are filled while the data is still sparse and each row is
then exploded up to the next one. Rows for idle minutes are only generated after the last shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    to_date,
    when,
)

from tickloom.config import (
    MINUTE_FIELDS,
    NEW_YORK_SESSION,
    PRICE_FIELDS,
    SIZE_FIELDS,
    TradingSession,
)
from tickloom.functions.market_time import minute_interval, session_close, session_open
from tickloom.functions.series import SeriesSpec
from tickloom.operators.skew import lookup_join, repartition_for_windows
from tickloom.workspace import checkpoint_dataframe, materialize

BASKET_KEY = ("basket_id",)


def get_session_dates(df: DataFrame, keys: Sequence[str] = BASKET_KEY) -> DataFrame:
    """Return each group's distinct dates as the sorted array `dates`."""
    days = df.select(*keys, to_date("timestamp").alias("date")).distinct()
    return days.groupBy(*keys).agg(sort_array(collect_list("date")).alias("dates"))


def build_session_grid(
    df: DataFrame,
    keys: Sequence[str] = BASKET_KEY,
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Return one row per group and session minute for the dates on which the group has data."""
    days = df.select(*keys, to_date("timestamp").alias("date")).distinct()
    grid = sequence(
        session_open("date", session),
        session_close("date", session),
        minute_interval(1),
    )
    return days.select(*keys, explode(grid).alias("timestamp"))


def fill_gaps(df: DataFrame, series: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """Forward-fill each column independently and backfill its leading nulls."""
    return df.withColumns({column: series.filled(column) for column in columns})


def with_spans(
    df: DataFrame, series: SeriesSpec, session: TradingSession = NEW_YORK_SESSION
) -> DataFrame:
    """Add `until`, the minute before the next row in the series, capped at the session close."""
    minute_before_next = series.following("timestamp") - minute_interval(1)
    return df.withColumn(
        "until", least(minute_before_next, session_close("timestamp", session))
    )


def align_to_grid(
    spans: DataFrame, idle_values: Mapping[str, Column], start_col: str = "timestamp"
) -> DataFrame:
    """Explode each row into minutes from `start_col` to `until`, using `idle_values` for repeats.

    The result covers the full grid only if every session has a row at its open.
    """
    panel = spans.withColumn(
        "_minute", explode(sequence(start_col, "until", minute_interval(1)))
    )
    is_repeat = col("_minute") > col("timestamp")
    fill_exprs = {
        c: when(is_repeat, value).otherwise(col(c)) for c, value in idle_values.items()
    }
    return panel.withColumns({**fill_exprs, "timestamp": col("_minute")}).drop(
        "until", "_minute"
    )


def fill_prices(bars: DataFrame, keys: Sequence[str] = BASKET_KEY) -> DataFrame:
    """Fill each ticker's missing prices within its group."""
    return fill_gaps(bars, _ticker_minutes(keys), PRICE_FIELDS)


def build_minute_runs(
    bars: DataFrame,
    keys: Sequence[str] = BASKET_KEY,
    session: TradingSession = NEW_YORK_SESSION,
    n_panel_rows: int | None = None,
) -> DataFrame:
    """Build a run-length encoded panel, where each row also covers the idle minutes up to `until`.

    Fills cross sessions but never groups, so `keys` sets their scope: a basket, or one chunk of it.
    `bars` is scanned twice (the second time only for its keys), so materialize it first.
    If `n_panel_rows` is given, partitions are sized for that expanded row count instead of the runs.
    """
    observed = bars.select(
        *keys, "timestamp", "tic", *MINUTE_FIELDS, lit(True).alias("observed")
    )
    sparse = observed.unionByName(
        _build_missing_open_rows(bars, keys, session), allowMissingColumns=True
    )
    if n_panel_rows:
        sparse = repartition_for_windows(sparse, [*keys, "tic"], n_panel_rows)
    runs = with_spans(fill_prices(sparse, keys), _ticker_minutes(keys), session)
    return runs.fillna(0, list(SIZE_FIELDS))


def build_observed_runs(
    downloads: DataFrame,
    keys: Sequence[str] = BASKET_KEY,
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Build the runs that start at a downloaded minute, keeping the earliest fetch of each minute.

    Deduplication and filling share one shuffle and one sort. `edge` flags a ticker's first and last
    run of each session for use by `with_session_open_rows`.
    """
    series = _ticker_minutes(keys)
    fetch_window = series.ordered.orderBy("timestamp", asc_nulls_last("fetched_at"))
    prev_timestamp = col("_before")
    has_fetch_time = col("fetched_at").isNotNull()
    deduplicated = (
        downloads.withColumn("_before", lag("timestamp").over(fetch_window))
        .filter(~prev_timestamp.eqNullSafe(col("timestamp")))
        .withColumns(
            {field: when(has_fetch_time, col(field)) for field in MINUTE_FIELDS}
        )
    )
    runs = with_spans(fill_prices(deduplicated, keys), series, session).fillna(
        0, list(SIZE_FIELDS)
    )
    is_first = prev_timestamp.isNull() | (
        prev_timestamp < session_open("timestamp", session)
    )
    is_last = col("until") == session_close("timestamp", session)
    return runs.withColumn("edge", is_first | is_last).drop("_before")


def with_session_open_rows(
    observed_runs: DataFrame,
    keys: Sequence[str] = BASKET_KEY,
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Add the missing session-open rows to the materialized output of `build_observed_runs`.

    The result matches `build_minute_runs`, but only the `edge` rows are shuffled.
    """
    open_rows = build_minute_runs(observed_runs.filter("edge"), keys, session).filter(
        ~col("observed")
    )
    return (
        observed_runs.withColumn("observed", lit(True))
        .select(*open_rows.columns)
        .union(open_rows)
    )


def expand_runs(runs: DataFrame, start_col: str = "timestamp") -> DataFrame:
    """Expand each run from `build_minute_runs` to one row per minute, starting at `start_col`.

    Idle minutes repeat the previous candle with zero volume and `observed` set to false.
    """
    idle_values = {**dict.fromkeys(SIZE_FIELDS, lit(0)), "observed": lit(False)}
    return align_to_grid(
        runs, {c: idle_values[c] for c in runs.columns if c in idle_values}, start_col
    )


def synchronize_minutes(
    bars: DataFrame,
    keys: Sequence[str] = BASKET_KEY,
    session: TradingSession = NEW_YORK_SESSION,
    reused: bool = False,
) -> DataFrame:
    """Build a dense panel with one row per ticker for every minute of its group's sessions.

    If the panel will be `reused`, the filled rows are checkpointed while they are still sparse.
    """
    bars = materialize(bars)
    runs = build_minute_runs(bars, keys, session, _count_cells(bars, keys, session))
    return expand_runs(checkpoint_dataframe(runs) if reused else runs)


def _count_cells(bars: DataFrame, keys: Sequence[str], session: TradingSession) -> int:
    ticker_days = bars.select(
        *keys, "tic", to_date("timestamp").alias("date")
    ).distinct()
    n_ticker_sessions = (count_distinct("tic") * count_distinct("date")).alias(
        "sessions"
    )
    total = (
        ticker_days.groupBy(*keys)
        .agg(n_ticker_sessions)
        .agg(F.sum("sessions"))
        .first()[0]
    )
    return (total or 0) * session.n_minutes


def _ticker_minutes(keys: Sequence[str]) -> SeriesSpec:
    return SeriesSpec((*keys, "tic"), "timestamp")


def _build_missing_open_rows(
    bars: DataFrame, keys: Sequence[str], session: TradingSession
) -> DataFrame:
    """Build a placeholder row wherever a ticker has no data at one of its group's session opens."""
    # Both aggregations below read all of these columns, so they share one shuffle.
    first_rows = bars.groupBy(*keys, "tic", to_date("timestamp")).agg(
        F.min("timestamp").alias("first")
    )
    tickers = first_rows.groupBy(*keys, "tic").agg(
        collect_list("first").alias("present")
    )
    session_opens = first_rows.groupBy(*keys).agg(
        collect_set(session_open("first", session)).alias("openings")
    )
    return (
        lookup_join(tickers, session_opens, keys)
        .repartition(*keys, "tic")
        .withColumn("timestamp", explode(array_except("openings", "present")))
        .select(*keys, "timestamp", "tic", lit(False).alias("observed"))
    )
