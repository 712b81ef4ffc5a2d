"""Find, label and parse the equity curves in experiment files.

`files` has one row per file, with a relative `path` and the full text as `content`. Unless there is
a `root` column, the first path segment is treated as the file's search root.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    when,
)

from tickloom.errors import DataError
from tickloom.functions import text
from tickloom.functions.series import SeriesSpec
from tickloom.operators.ordering import with_row_index
from tickloom.operators.skew import lookup_join

# Path suffixes and column names of result files.
PREFERRED_SUFFIX = "/results/results.csv"
RESULT_SUFFIX = "/results.csv"
VALUE_COLUMN = "account_value"
DATE_COLUMN = "date"

FILE_STEPS = SeriesSpec(("path",), "step")


def with_root(files: DataFrame) -> DataFrame:
    """Add a `root` column from the first path segment, unless one already exists."""
    return (
        files
        if "root" in files.columns
        else files.withColumn("root", text.get_path_segment("path", 1))
    )


def is_named_directly() -> Column:
    """Check whether a CSV file was requested explicitly, meaning its path equals its root."""
    return (col("path") == col("root")) & col("path").like("%/%.csv")


def select_result_files(files: DataFrame) -> DataFrame:
    """Each root's `results/results.csv` files or, if it has none, its other `results.csv` files."""
    is_preferred = col("path").endswith(PREFERRED_SUFFIX)
    candidates = with_root(files).filter(
        col("path").endswith(RESULT_SUFFIX) | is_named_directly()
    )
    preferred_roots = candidates.filter(is_preferred).select("root").distinct()
    fallbacks = lookup_join(
        candidates.filter(~is_preferred), preferred_roots, ["root"], "left_anti"
    )
    return candidates.filter(is_preferred).unionByName(fallbacks)


def require_files(files: DataFrame, description: str) -> DataFrame:
    """Return `files` unchanged, or raise `DataError` if it is empty."""
    if files.isEmpty():
        raise DataError(f"no {description} was found")
    return files


def with_header(files: DataFrame) -> DataFrame:
    """Split `content` into a `header` array of field names and a `data_lines` array."""
    file_lines = files.withColumn("_lines", text.split_lines("content"))
    return file_lines.withColumns(
        {
            "header": text.split_fields(get("_lines", 0)),
            "data_lines": F.slice("_lines", 2, array_size("_lines")),
        }
    ).drop("_lines", "content")


def find_files_without_values(result_files: DataFrame) -> DataFrame:
    """Return the paths of files without an account value column, which `parse_results` skips."""
    has_value_column = array_contains("header", VALUE_COLUMN)
    return (
        with_header(result_files)
        .filter(~has_value_column.eqNullSafe(True))
        .select("path")
    )


def parse_results(result_files: DataFrame) -> DataFrame:
    """Parse data lines into rows numbered by `step`, resolving columns from each file's header."""
    lines = with_header(result_files).select(
        "path",
        text.find_field_index("header", DATE_COLUMN).alias("date_at"),
        text.find_field_index("header", VALUE_COLUMN).alias("value_at"),
        "data_lines",
    )
    usable_lines = when(col("value_at") >= 0, col("data_lines"))
    return (
        lines.select("*", posexplode(usable_lines).alias("step", "line"))
        .withColumn("fields", text.split_fields("line"))
        .select(
            "path",
            col("step").cast("long"),
            text.parse_time(get("fields", "date_at")).alias("date"),
            text.parse_decimal(get("fields", "value_at")).alias("account_value"),
        )
    )


def experiment_folder(path_col: str = "path") -> Column:
    """Strip the file name and any trailing `results` segment from a result file's path."""
    return regexp_replace(path_col, r"((\A|/)results)?/[^/]*\z", "")


def derive_run_labels(result_files: DataFrame) -> DataFrame:
    """Label each file with the shortest unique path suffix of its `folder`.

    Suffixes are counted rather than compared pairwise. If none is unique, the full folder is used.
    """
    folders = result_files.select("path", experiment_folder().alias("folder"))
    depths = sequence(lit(1), size(split("folder", "/")))
    shortest_suffixes = (
        folders.withColumn("depth", explode(depths))
        .groupBy("depth", expr("substring_index(folder, '/', -depth)").alias("ending"))
        .agg(count("*").alias("n_files"), F.min("path").alias("path"))
        .filter(col("n_files") == 1)
        .groupBy("path")
        .agg(min_by("ending", "depth").alias("ending"))
    )
    label = coalesce("ending", "folder").alias("label")
    return folders.join(shortest_suffixes, "path", "left").select(
        "path", "folder", label
    )


def assign_explicit_labels(files: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Assign `labels` to files in path order. There must be exactly one label per file."""
    indexed_files = with_row_index(files.select("path"), ["path"])
    if (n_files := indexed_files.count()) != len(labels):
        raise DataError(f"got {len(labels)} labels for {n_files} files")
    label = get(lit(list(labels)), col("row_index").cast("int"))
    return indexed_files.select("path", label.alias("label"))
