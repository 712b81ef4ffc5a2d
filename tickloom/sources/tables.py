"""Landing tables, each stored as one Parquet file or folder named `<table>.parquet`."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from tickloom.config import (
    DOW_30,
    NEW_YORK_SESSION,
    SINGLE_BASKET_ID,
    Period,
    TradingSession,
)
from tickloom.errors import DataError
from tickloom.filesystem import Folder, escape_glob
from tickloom.operators.align import synchronize_minutes
from tickloom.operators.chunks import chunk_runs, plan_chunks
from tickloom.operators.daily import correct_daily_bars
from tickloom.operators.minutes import (
    merge_downloads,
    select_regular_hours,
    select_requested,
    session_minutes,
)
from tickloom.operators.observations import filter_to_period
from tickloom.operators.requests import bar_targets, deduplicate_members

# Backlogs are streamed in micro-batches of this size, which limits the work lost on a restart.
BYTES_PER_BATCH = 100 * 1024**3

# Timestamps are in UTC.
SCHEMAS = {
    "baskets": """
        basket_id bigint, name string, start_date date, end_date date, bars_per_day int,
        chunk_months int""",
    "basket_members": "basket_id bigint, symbol string",
    "minute_bars": """
        basket_id bigint, symbol string, timestamp timestamp_ntz, open double, high double,
        low double, close double, volume double, trade_count bigint, vwap double,
        fetched_at timestamp_ntz""",
    "daily_bars": """
        tic string, date date, open double, high double, low double, close double, volume double,
        fetched_at timestamp_ntz""",
    "index_quotes": "index_name string, date date, close double",
    "backtests": """
        run_id bigint, basket_id bigint, exp_name string, start_date string, end_date string,
        params struct<learning_rate: double, ent_coef: double, n_steps: int, batch_size: int>""",
    "executed_trades": "trade_id bigint, run_id bigint, date date, tic string, shares double",
    "candidate_curves": """
        ensemble_id bigint, strategy int, step bigint, date date, account_value double""",
    "agent_actions": "ensemble_id bigint, strategy int, step bigint, tic string, action double",
    "ensemble_holdings": "ensemble_id bigint, step bigint, tic string, held double",
    "ensemble_trades": "ensemble_id bigint, step bigint, tic string, shares double",
    "run_files": "path string, content string, modified_at timestamp_ntz",
}


class LandingZone:
    """A folder of landing tables, read with explicit schemas that resolve columns by name."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        session: TradingSession = NEW_YORK_SESSION,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.session = session

    def table(self, name: str) -> DataFrame:
        """Read a raw landing table."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a landing table as a file stream."""
        if f"{name}.parquet" not in Folder(self.spark, self.folder).names():
            raise DataError(f"there is no table {name} in {self.folder}")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # Include files of any age, and use a glob so that single-file tables also work.
        folder = escape_glob(self.folder)
        return reader.option("maxFileAge", "36500d").parquet(
            f"{folder}/{{{name}.parquet}}"
        )

    def members(self) -> DataFrame:
        """Return each basket's distinct tickers."""
        return deduplicate_members(self.table("basket_members"))

    def bar_targets(self) -> DataFrame:
        """Return each basket's target number of bars per day."""
        return bar_targets(self.table("baskets"))

    def chunks(self) -> DataFrame:
        """Return the chunks in which each basket's minute bars are stored."""
        return plan_chunks(self.table("baskets"), self.table("basket_members"))

    def chunk_runs(self, raw_df: DataFrame, chunks_df: DataFrame) -> DataFrame:
        """Compute each chunk's observed runs from the raw minute bars."""
        return chunk_runs(raw_df, self.members(), chunks_df, self.session)

    def minute_bars(self) -> DataFrame:
        """Return the requested minute bars in UTC, with overlapping downloads merged."""
        return merge_downloads(self._requested(self.table("minute_bars")))

    def session_minutes(
        self, raw_df: DataFrame | None = None, ranges_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the requested regular-hours minute bars from `raw_df` or the landing table.

        `ranges_df` overrides each basket's `start_date` and `end_date`; its other columns are kept.
        """
        raw_df = self.table("minute_bars") if raw_df is None else raw_df
        return session_minutes(self._requested(raw_df, ranges_df), self.session)

    def session_downloads(self) -> DataFrame:
        """Like `session_minutes`, but leave overlapping downloads for the caller to merge."""
        return select_regular_hours(
            self._requested(self.table("minute_bars")), self.session
        )

    def minute_panel(self, reused: bool = False) -> DataFrame:
        """Align each basket's minute bars to a dense grid, filling gaps over its whole period."""
        return synchronize_minutes(
            self.session_minutes(), session=self.session, reused=reused
        )

    def daily_bars(
        self, tickers: Sequence[str] | None = None, period: Period | None = None
    ) -> DataFrame:
        """Return daily bars with vendor corrections applied. Both filters are pushed down."""
        raw_df = self.table("daily_bars")
        if tickers is not None:
            raw_df = raw_df.filter(col("tic").isin(list(tickers)))
        if period is not None:
            raw_df = filter_to_period(raw_df, period)
        return correct_daily_bars(raw_df)

    def _requested(
        self, raw_df: DataFrame, ranges_df: DataFrame | None = None
    ) -> DataFrame:
        if ranges_df is None:
            ranges_df = self.table("baskets").select(
                "basket_id", "start_date", "end_date"
            )
        requests_df = self.members().join(ranges_df, "basket_id")
        return select_requested(raw_df, requests_df, self._n_listed).drop(
            "start_date", "end_date"
        )

    @cached_property
    def _n_listed(self) -> int:
        return self.table("basket_members").count()


class DatasetRequest(NamedTuple):
    """A dataset request given as arguments instead of landing tables. `end_date` is exclusive."""

    start_date: date
    end_date: date
    tickers: Sequence[str] = DOW_30
    bars_per_day: int | None = None
    chunk_months: int | None = None


class AdHocLandingZone(LandingZone):
    """A landing zone scoped to one `DatasetRequest`, using prices downloaded for any basket."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        request: DatasetRequest,
        session: TradingSession = NEW_YORK_SESSION,
    ):
        super().__init__(spark, folder, session)
        self.request = request

    def table(self, name: str) -> DataFrame:
        """Return a landing table as if this request were the only basket."""
        params = self.request._asdict()
        tickers = list(params.pop("tickers"))
        basket_id = lit(SINGLE_BASKET_ID).cast("long")
        basket_df = self.spark.range(1).select(basket_id.alias("basket_id"))
        if name == "baskets":
            request_df = basket_df.withColumns(
                {key: lit(value) for key, value in params.items()}
            )
            return request_df.to(StructType.fromDDL(SCHEMAS[name]))
        if name == "basket_members":
            return basket_df.withColumn("symbol", explode(lit(tickers)))
        if name == "minute_bars":
            is_requested = col("symbol").isin(tickers) & self._in_range("timestamp")
            return (
                super()
                .table(name)
                .filter(is_requested)
                .withColumn("basket_id", basket_id)
            )
        if name == "daily_bars":
            return (
                super()
                .table(name)
                .filter(col("tic").isin(tickers) & self._in_range("date"))
            )
        return super().table(name)

    def _in_range(self, time_col: str) -> Column:
        start = str(self.request.start_date)
        end = str(self.request.end_date)
        return (col(time_col) >= start) & (col(time_col) < end)
