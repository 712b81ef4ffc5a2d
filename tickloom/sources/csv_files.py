"""CSV I/O for single-machine tools. Writes are ordered, and reads resolve columns by name."""

import csv
import json
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, regexp_count, when
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tickloom.config import SINGLE_BASKET_ID
from tickloom.errors import DataError
from tickloom.filesystem import Folder
from tickloom.operators.ordering import with_row_index
from tickloom.workspace import materialize

ROW_INDEX = "row_index"
PANEL_ORDER = ("basket_id", "date", "tic")
# Written alongside the panel files so that readers need no extra scan to infer their layout.
LAYOUT_MANIFEST_FILE = "_layout.json"

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
GZIP_OPTIONS = {
    "compression": "gzip",
    # Numeric text has little repetition, so higher levels are much slower and save little space.
    "zlib.compress.level": "BEST_SPEED",
    # Limit the file size, because gzip files are not splittable.
    "maxRecordsPerFile": 500_000,
}
READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    # With a sentinel that never occurs, an empty field is null and a quoted one is an empty string.
    "nullValue": "\0",
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "nanValue": "nan",
}


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write `df` to a new folder without sorting. A `row_index` column gets an empty header."""
    options = WRITE_OPTIONS | GZIP_OPTIONS if gzip else WRITE_OPTIONS
    df.withColumnRenamed(ROW_INDEX, "").write.options(**options).csv(path)


def write_panel_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write `df` with `write_csv` and add a layout manifest for `read_panel_csv`."""
    string_cols = (col(name) for name, data_type in df.dtypes if data_type == "string")
    has_newline = reduce(
        or_, (c.contains(eol) for c in string_cols for eol in "\r\n"), lit(False)
    )
    metrics = Observation()
    folder = Folder(df.sparkSession, path)
    write_csv(df.observe(metrics, count_if(has_newline).alias("n_breaks")), path, gzip)
    manifest = [df.columns, metrics.get["n_breaks"] > 0, _list_data_files(folder)]
    folder.publish_text(
        LAYOUT_MANIFEST_FILE, f"{LAYOUT_MANIFEST_FILE}.draft", json.dumps(manifest)
    )


def write_table_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    index: bool = False,
    gzip: bool = False,
) -> None:
    """Write CSV files that are globally sorted by `order_by` when read in file name order.

    With `index`, an unnamed first column numbers the rows from 0 across all files.
    """
    sorted_df = (
        with_row_index(df, order_by, ROW_INDEX) if index else df.orderBy(*order_by)
    )
    write_panel_csv(sorted_df, path, gzip=gzip)


def read_panel_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of `schema` from CSV files, resolving them against each file's header.

    Other columns are ignored. An unnamed first column is read as `row_index`, which is null for
    files without one, and a file without `basket_id` is treated as a single basket. Any other
    missing column, or a malformed value, raises an error.
    """
    target_schema = StructType.fromDDL(schema).toNullable()
    required_cols = [
        name for name in target_schema.names if name not in (ROW_INDEX, "basket_id")
    ]
    layouts = _group_files_by_layout(spark, path, required_cols)
    scans = (
        _scan(spark, paths, layout, target_schema) for layout, paths in layouts.items()
    )
    df = reduce(
        DataFrame.union, scans, spark.createDataFrame([], target_schema).limit(0)
    )
    return (
        df.fillna(SINGLE_BASKET_ID, ["basket_id"])
        if "basket_id" in target_schema.names
        else df
    )


def count_panel_columns(columns: Sequence[str]) -> Column:
    """Return a panel's column count as a literal, excluding the row index and `basket_id`."""
    return lit(len(set(columns) - {ROW_INDEX, "basket_id"}))


def read_panel_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted, distinct column names from the headers of a panel's CSV files."""
    layouts = _group_files_by_layout(spark, path, PANEL_ORDER[1:])
    return sorted({name for layout in layouts for name in layout.header})


class _CsvLayout(NamedTuple):
    """The header and multiline setting shared by all files in one scan.

    Spark resolves CSV columns by position, so each distinct header needs its own scan. Files with
    quoted newlines are also scanned separately, because multiline reads are not splittable.
    """

    header: tuple[str, ...]
    multi_line: bool


def _list_data_files(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _group_files_by_layout(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> dict[_CsvLayout, list[str]]:
    """Group files by layout, using the manifest if it is valid and inspecting them otherwise."""
    folder = Folder(spark, path)
    if LAYOUT_MANIFEST_FILE in folder.names():
        header, multi_line, file_names = json.loads(
            folder.read_text(LAYOUT_MANIFEST_FILE)
        )
        if file_names == _list_data_files(folder) and set(header).issuperset(
            required_cols
        ):
            return {_CsvLayout(tuple(header), multi_line): [path]}
    return _inspect_files(spark, path, required_cols)


def _inspect_files(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> dict[_CsvLayout, list[str]]:
    lines_df = spark.read.text(path)
    line = col("value")
    is_header = reduce(
        and_, map(line.contains, required_cols), col("_metadata.file_block_start") == 0
    )
    has_open_quote = line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    files_df = materialize(
        lines_df.where(is_header | has_open_quote)
        .groupBy(col("_metadata.file_path"))
        .agg(
            F.first(when(is_header, line), ignorenulls=True).alias("header_line"),
            bool_or(has_open_quote).alias("multi_line"),
        )
    )
    layouts, n_valid_files = {}, 0
    layout_counts_df = files_df.dropna().groupBy("header_line", "multi_line").count()
    for header_line, multi_line, n_files in layout_counts_df.collect():
        first, *rest = next(csv.reader([header_line]))
        if {first, *rest}.issuperset(required_cols):
            layouts[header_line, multi_line] = _CsvLayout(
                (first or ROW_INDEX, *rest), multi_line
            )
            n_valid_files += n_files
    if n_valid_files < len(lines_df.inputFiles()):
        raise DataError(
            f"some files in {path} lack one of the columns {list(required_cols)}"
        )
    if len(set(layouts.values())) < 2:
        return dict.fromkeys(layouts.values(), [path])

    # Individual file paths are only needed when the folder has mixed layouts.
    files_by_layout: dict[_CsvLayout, list[str]] = {}
    for file_uri, header_line, multi_line in files_df.toLocalIterator():
        files_by_layout.setdefault(layouts[header_line, multi_line], []).append(
            unquote(file_uri)
        )
    return files_by_layout


def _scan(
    spark: SparkSession, paths: list[str], layout: _CsvLayout, schema: StructType
) -> DataFrame:
    # Read integers as doubles, because pandas writes them as floats once a column has had a null.
    types = {
        f.name: DoubleType() if f.dataType == IntegerType() else f.dataType
        for f in schema
    }
    fields = [
        (
            StructField(name, types[name])
            if name in types and layout.header.index(name) == position
            else StructField(f"_ignored_{position}", StringType())
        )
        for position, name in enumerate(layout.header)
    ]
    reader = spark.read.schema(StructType(fields)).options(**READ_OPTIONS)
    return reader.csv(paths, multiLine=layout.multi_line).to(schema)
