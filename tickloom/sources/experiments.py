"""Read experiment files as `root`, `path` and `content` rows, from folders or a landing table."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    ifnull,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from tickloom.filesystem import Folder, escape_glob
from tickloom.operators.run_results import with_root
from tickloom.session import run_concurrently

_FILE_NAME_GLOB = "{results,progress}.csv"


def scan_experiment_folders(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read the result and log files under each root. A root may also be a single CSV file.

    Returned paths are absolute, and hidden folders are searched too. A root that does not exist
    yields no rows.
    """
    scans = run_concurrently(
        spark, *(partial(_scan_root, spark, root) for root in _drop_nested_roots(roots))
    )
    return reduce(DataFrame.union, scans, _create_empty_files_df(spark))


def filter_by_roots(files_df: DataFrame, roots: Sequence[str] | None) -> DataFrame:
    """Keep the files at or below `roots`. If None, each file's root is its first path segment."""
    if roots is None:
        return with_root(files_df)
    candidates = lit(_drop_nested_roots(roots)).cast("array<string>")
    matches = F.filter(
        candidates,
        lambda root: concat("path", lit("/")).startswith(concat(root, lit("/"))),
    )
    return files_df.withColumn("root", get(matches, 0)).filter(col("root").isNotNull())


def _create_empty_files_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "root string, path string, content string").limit(
        0
    )


def _scan_root(spark: SparkSession, root: str) -> DataFrame:
    is_file = root.endswith(".csv")
    candidates = [escape_glob(root)] if is_file else _iter_globs_by_depth(spark, root)
    if not (
        patterns := [glob for glob in candidates if Folder(spark, glob).has_matches()]
    ):
        return _create_empty_files_df(spark)
    text_df = spark.read.text(patterns, wholetext=True)
    # Empty files produce no rows, so recover them from the file listing.
    files_df = spark.createDataFrame(
        pa.table({"file": pa.array(text_df.inputFiles(), pa.string())})
    )
    return (
        files_df.select(_uri_to_path("file"))
        .join(
            text_df.select(_uri_to_path("_metadata.file_path"), "value"), "path", "left"
        )
        .select(col("path") if is_file else lit(root), "path", ifnull("value", lit("")))
    )


def _iter_globs_by_depth(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield one glob per depth, as Spark's recursive listing skips `_` and `.` prefixed folders."""
    prefix = escape_glob(root)
    while Folder(spark, f"{prefix}/*").has_matches():
        yield f"{prefix}/{_FILE_NAME_GLOB}"
        prefix += "/*"


def _uri_to_path(uri_col: str) -> Column:
    encoded_path = regexp_replace(uri_col, r"\Afile:/+", "/")
    return url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias("path")


def _drop_nested_roots(roots: Sequence[str]) -> list[str]:
    """Drop roots nested under another root, so that no file is read twice."""
    paths = {root.rstrip("/") for root in roots}
    return sorted(
        path for path in paths if not any(path.startswith(f"{p}/") for p in paths)
    )
