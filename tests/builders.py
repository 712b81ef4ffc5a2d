"""Helpers for building small test inputs. All tickers, prices and files are synthetic."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
DEFAULT_FETCHED_AT = datetime(2026, 4, 1)


def make_arrow_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_landing_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append the rows to each named table in `data_dir` as a new Parquet file."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), path)
    return str(data_dir)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list, sorted by `order_by` and then by its own values."""
    return [row[-1] for row in collect_tuples(df, *order_by, column)]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    rows = (tuple(row) for row in df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def new_york_to_utc(local_time: str | datetime) -> datetime:
    """Convert a New York local time to a naive UTC datetime."""
    naive = (
        datetime.fromisoformat(local_time)
        if isinstance(local_time, str)
        else local_time
    )
    return (
        naive.replace(tzinfo=ZoneInfo("America/New_York"))
        .astimezone(UTC)
        .replace(tzinfo=None)
    )


def make_basket(
    basket_id: int,
    start: str = "2026-01-01",
    end: str = "2026-06-01",
    bars_per_day: int | None = None,
    chunk_months: int | None = None,
) -> tuple:
    dates = date.fromisoformat(start), date.fromisoformat(end)
    return (basket_id, None, *dates, bars_per_day, chunk_months)


def make_minute_bar(
    symbol: str,
    local_time: str,
    price: float = 10.0,
    basket_id: int = 1,
    fetched_at: datetime = DEFAULT_FETCHED_AT,
    **overrides: float | None,
) -> tuple:
    """Build a raw minute bar with flat OHLC prices, volume 100 and 2 trades, unless overridden."""
    ohlc = dict.fromkeys(("open", "high", "low", "close"), price)
    measures = {**ohlc, "volume": 100.0, "trade_count": 2, "vwap": price, **overrides}
    return (
        basket_id,
        symbol,
        new_york_to_utc(local_time),
        *measures.values(),
        fetched_at,
    )


def get_file_mtimes(data_dir: Path | str) -> dict[Path, int]:
    """Return the modification time of every data file under `data_dir`."""
    return {path: path.stat().st_mtime_ns for path in Path(data_dir).rglob("part-*")}


def corrupt_unmatched_files(data_dir: Path, **column_values: object) -> int:
    """Corrupt the data files with no row matching `column_values` and return their count."""
    filters = [(column, "=", value) for column, value in column_values.items()]
    unmatched_files = [
        path
        for path in get_file_mtimes(data_dir)
        if not len(pq.read_table(path, filters=filters))
    ]
    for path in unmatched_files:
        path.write_bytes(b"made-up damage")
    return len(unmatched_files)
