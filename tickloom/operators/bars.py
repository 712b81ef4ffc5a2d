"""Aggregate minute data into value bars and derive bar-level features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from tickloom.config import (
    BARS_PER_DAY,
    INDICATORS,
    NEW_YORK_SESSION,
    SIZE_FIELDS,
    TradingSession,
)
from tickloom.functions.market_time import encode_cyclic, epoch_seconds, to_iso_string
from tickloom.functions.numeric import or_zero, relative_change, traded_value
from tickloom.functions.series import SeriesSpec
from tickloom.operators.align import BASKET_KEY, expand_runs, fill_gaps
from tickloom.operators.bar_cuts import cut_bars, cut_market_bars
from tickloom.operators.indicators import add_indicators
from tickloom.operators.skew import fan_out_join
from tickloom.workspace import materialize

BAR_KEY = ("basket_id", "bar_id")
TICKER_BAR_KEY = (*BAR_KEY, "tic")
TICKER_BARS = SeriesSpec(("basket_id", "tic"), "bar_id")

TIME_COLUMNS = ("start_time", "end_time", "duration")
OHLC_COLUMNS = ("open", "high", "low", "close")
MICROSTRUCTURE_COLUMNS = ("hhi", "cs_vol", "agg_imbalance")
TIME_EMBEDDING_COLUMNS = ("time_sin", "time_cos", "day_sin", "day_cos")

# Added to a minute's high-low range so that price pressure is defined when the range is zero.
RANGE_PADDING = 1e-5
# Periods of the time embeddings: minutes per session and trading days per week.
MINUTE_PERIOD = 390
WEEKDAY_PERIOD = 5


def with_minute_measures(panel: DataFrame) -> DataFrame:
    """Add per-minute traded value (at VWAP and at close), trade size, return and price pressure."""
    price_change = col("close") - col("open")
    price_range = col("high") - col("low")
    return panel.withColumns(
        {
            "vol_price": col("vwap") * col("volume"),
            "tick_size": try_divide("volume", "trade_count"),
            "dollar_vol": col("close") * col("volume"),
            "ret": relative_change("close", "open"),
            "price_pressure": try_divide(price_change, price_range + RANGE_PADDING),
        }
    )


def candle_aggregates(order: str = "timestamp") -> list[Column]:
    """Return aggregates for first open, max high, min low, last close and total volume, ignoring nulls."""

    def order_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), col(order))

    return [
        min_by("open", order_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", order_if_not_null("close")).alias("close"),
        or_zero(F.sum("volume")).alias("volume"),
    ]


def time_aggregates() -> list[Column]:
    """Return aggregates for a group's first timestamp, last timestamp and row count."""
    return [
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        F.count("*").alias("duration"),
    ]


def compute_bar_spans(
    bar_ids: DataFrame, keys: Sequence[str] = BASKET_KEY
) -> DataFrame:
    """Aggregate per-minute bar IDs into one time span per bar and clock `hour`."""
    return bar_ids.groupBy(*keys, "bar_id", _epoch_hour().alias("hour")).agg(
        *time_aggregates()
    )


def compute_bar_times(spans: DataFrame, keys: Sequence[str] = BASKET_KEY) -> DataFrame:
    """Roll up hourly bar spans to each bar's `start_time`, `end_time` and `duration` in minutes."""
    return spans.groupBy(*keys, "bar_id").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("duration").alias("duration"),
    )


def attach_bar_ids(
    panel: DataFrame, spans: DataFrame, keys: Sequence[str] = BASKET_KEY
) -> DataFrame:
    """Add `bar_id` to each minute row from `compute_bar_spans` output, dropping unmatched rows.

    This is a range join binned by hour. Compared with joining on the minute, the lookup side is
    about 20x smaller and adjacent minutes stay co-located for the downstream aggregation, while a
    large basket is still distributed across all hours of its history. Materialize `spans` first
    so that Spark knows its size and can avoid shuffling `panel` where possible.
    """
    return (
        panel.withColumn("hour", _epoch_hour())
        .join(spans, [*keys, "hour"])
        .filter(col("timestamp").between(col("start_time"), col("end_time")))
        .select(*panel.columns, "bar_id")
    )


def expand_runs_with_bar_ids(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """Expand the output of `build_minute_runs` to minute rows with a `bar_id`.

    Runs are split at bar boundaries before expansion, which keeps idle minutes out of the join.
    `spans` is much smaller, so it is the build side of a hash join, which avoids sorting `runs`.
    """
    overlap_start = greatest("timestamp", "start_time")
    overlap_end = least("until", "end_time")
    split_runs = (
        runs.withColumn("hour", explode(sequence(_epoch_hour(), _epoch_hour("until"))))
        .join(spans.hint("shuffle_hash"), [*BASKET_KEY, "hour"])
        .filter(overlap_start <= overlap_end)
        .withColumns({"_first": overlap_start, "until": overlap_end})
    )
    return expand_runs(
        split_runs.select(*runs.columns, "bar_id", "_first"), "_first"
    ).drop("_first")


def bar_ohlcv(panel: DataFrame) -> DataFrame:
    """Aggregate times, OHLCV, trade count, `vwap` and `avg_tick_size` per bar and ticker.

    `avg_tick_size` is the mean of per-minute trade sizes, not a ratio of sums. The remaining
    columns are partial aggregates that let `compute_bar_microstructure` avoid a second pass.
    """
    bars = (
        with_minute_measures(panel)
        .groupBy(*TICKER_BAR_KEY)
        .agg(
            *time_aggregates(),
            *candle_aggregates(),
            F.sum("trade_count").alias("trade_count"),
            avg("tick_size").alias("avg_tick_size"),
            F.sum("vol_price").alias("vol_price"),
            F.sum("dollar_vol").alias("dollar_vol"),
            F.sum(col("dollar_vol") * col("dollar_vol")).alias("dollar_squares"),
            F.sum(col("dollar_vol") * col("price_pressure")).alias("dollar_pressure"),
            F.count("ret").alias("ret_count"),
            avg("ret").alias("ret_mean"),
            var_pop("ret").alias("ret_variance"),
        )
    )
    return bars.withColumn("vwap", try_divide("vol_price", "volume"))


def compute_bar_microstructure(ticker_bars: DataFrame) -> DataFrame:
    """Compute pooled per-bar statistics from the partial aggregates of `bar_ohlcv`.

    `hhi` sums each ticker-minute's squared share of the bar's traded value, `cs_vol` is the sample
    standard deviation of their returns, and `agg_imbalance` is their value-weighted price pressure.
    """
    total_value = F.sum("dollar_vol")
    count = col("ret_count")
    mean = col("ret_mean")
    ss_within = F.sum(count * col("ret_variance"))
    raw_ss_between = F.sum(count * mean * mean) - try_divide(
        F.sum(count * mean) ** 2, F.sum(count)
    )
    # Clamp the between-ticker sum of squares to its bounds to limit floating-point cancellation error.
    max_ss_between = F.sum(count) * (F.max(mean) - F.min(mean)) ** 2 / 4
    ss_between = greatest(least(raw_ss_between, max_ss_between), lit(0.0))
    return ticker_bars.groupBy(*BAR_KEY).agg(
        or_zero(try_divide(F.sum("dollar_squares"), total_value * total_value)).alias(
            "hhi"
        ),
        sqrt(try_divide(ss_within + ss_between, F.sum(count) - 1)).alias("cs_vol"),
        or_zero(try_divide(F.sum("dollar_pressure"), total_value)).alias(
            "agg_imbalance"
        ),
    )


def participation_rate(panel: DataFrame) -> DataFrame:
    """Add each ticker-minute's share of its bar's total traded value, at closing prices."""
    measures = with_minute_measures(panel)
    totals = materialize(
        measures.groupBy(*BAR_KEY).agg(F.sum("dollar_vol").alias("_total"))
    )
    rate = try_divide("dollar_vol", "_total").alias("participation_rate")
    return measures.join(totals, list(BAR_KEY)).select(
        *panel.columns, "dollar_vol", rate
    )


def with_time_embeddings(
    bar_times: DataFrame, minute_period: int = MINUTE_PERIOD
) -> DataFrame:
    """Add a consecutive `step`, the string key `date` and cyclic time features to each bar.

    `bar_times` is the output of `compute_bar_times`. The intraday cycle counts the basket's grid
    minutes. Its default period is one less than a session's 391 minutes, so its phase drifts by
    one minute per day; trained agents depend on this behavior.
    """
    series = SeriesSpec(BASKET_KEY, "bar_id")
    elapsed = F.sum("duration").over(series.running)
    return (
        bar_times.withColumns({"step": series.position(), "_elapsed": elapsed})
        .withColumns(
            {
                "date": to_iso_string("end_time"),
                **encode_cyclic("time", col("_elapsed"), minute_period),
                **encode_cyclic("day", weekday("end_time"), WEEKDAY_PERIOD),
            }
        )
        .drop("_elapsed")
    )


def bar_dataset(
    runs: DataFrame,
    targets: DataFrame,
    indicators: Sequence[str] = INDICATORS,
    session: TradingSession = NEW_YORK_SESSION,
) -> DataFrame:
    """Build the training dataset from minute runs, with one row per basket, bar and ticker.

    A ticker may be missing for entire sessions. It still gets a zero-volume row in those bars,
    with prices and features filled from its adjacent bars like any other gap.
    """
    spans = materialize(compute_bar_spans(cut_bars(runs, targets, session)))
    ticker_bars = materialize(
        bar_ohlcv(expand_runs_with_bar_ids(runs, spans)).drop(*TIME_COLUMNS)
    )
    bar_features = with_time_embeddings(compute_bar_times(spans)).join(
        compute_bar_microstructure(ticker_bars), list(BAR_KEY)
    )
    tickers = ticker_bars.select("basket_id", "tic").distinct()
    dense_bars = (
        fan_out_join(tickers, bar_features, BASKET_KEY)
        .join(ticker_bars, list(TICKER_BAR_KEY), "left")
        .fillna(0, list(SIZE_FIELDS))
        .repartition(*TICKER_BARS.keys)
    )
    fill_cols = (*OHLC_COLUMNS, "avg_tick_size", "vwap", "cs_vol", *indicators)
    return fill_gaps(
        add_indicators(dense_bars, TICKER_BARS, indicators), TICKER_BARS, fill_cols
    ).select(
        *TICKER_BAR_KEY,
        *TIME_COLUMNS,
        *OHLC_COLUMNS,
        *SIZE_FIELDS,
        "avg_tick_size",
        "vwap",
        *MICROSTRUCTURE_COLUMNS,
        *TIME_EMBEDDING_COLUMNS,
        *indicators,
        "date",
    )


def build_sparse_bars(
    bars: DataFrame, spans: DataFrame, keys: Sequence[str] = BASKET_KEY
) -> DataFrame:
    """Build value bars from unaligned minutes. A ticker only appears in bars where it has data."""
    candles = (
        attach_bar_ids(bars, spans, keys)
        .groupBy(*keys, "bar_id", "tic")
        .agg(*candle_aggregates(), F.sum(traded_value()).alias("traded_value"))
    )
    return candles.join(compute_bar_times(spans, keys), [*keys, "bar_id"]).select(
        *keys,
        "bar_id",
        "tic",
        "start_time",
        "end_time",
        *OHLC_COLUMNS,
        "volume",
        "traded_value",
    )


def market_wide_bars(bars: DataFrame, bars_per_day: int = BARS_PER_DAY) -> DataFrame:
    """Build one set of value bars for all tickers, keeping the earliest fetch per ticker-minute."""
    fields = (*OHLC_COLUMNS, "volume", "vwap")
    earliest_fetch = F.min(struct("fetched_at", "basket_id", *fields))
    deduplicated = materialize(
        bars.groupBy("timestamp", "tic")
        .agg(earliest_fetch.alias("first"))
        .select(
            "timestamp", "tic", *(col("first")[field].alias(field) for field in fields)
        )
    )
    spans = materialize(
        compute_bar_spans(cut_market_bars(deduplicated, bars_per_day), keys=())
    )
    return build_sparse_bars(deduplicated, spans, keys=())


def _epoch_hour(time_col: str = "timestamp") -> Column:
    return floor(epoch_seconds(time_col) / 3600)
