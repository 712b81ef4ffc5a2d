"""Streaming job for the daily bar feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.jobs.daily_upsert import DAILY_BARS, merge_daily_load
from tickloom.sources.store import Store, Table
from tickloom.streaming.base import TableStream
from tickloom.streaming.summaries import find_backlog, update_smoothed_closes


class SmoothedCloseStream(TableStream):
    """Maintains each ticker's smoothed closes (min, max, mean, EMA) for the next trading day.

    New days update the stored values incrementally. A correction can affect any past date, so its
    ticker is recomputed from the stored bars.
    """

    source = "daily_bars"
    result = Table(
        "smoothed_closes",
        ("tic",),
        """tic string, n_days bigint, last_date date, close_min double, close_max double,
        close_mean double, close_ema double, recent_closes array<double>""",
    )

    def update(self, store: Store, batch_df: DataFrame) -> None:
        merged_df = merge_daily_load(store, batch_df)
        is_late = col("date") <= col("last_date")
        backlog = find_backlog(store, self.result, DAILY_BARS, merged_df, is_late)
        # Delete and append instead of upserting, as a correction can remove a ticker's only close.
        store.retire(self.result, merged_df)
        store.append(self.result, update_smoothed_closes(backlog))
