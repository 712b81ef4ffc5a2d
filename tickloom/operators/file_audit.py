"""Audit which experiment files are used in the comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_size, col, lit, size, when

from tickloom.functions import text
from tickloom.functions.numeric import or_zero
from tickloom.operators.run_results import (
    RESULT_SUFFIX,
    VALUE_COLUMN,
    select_result_files,
    with_header,
)
from tickloom.operators.training_logs import LOG_SUFFIX, TIMESTEPS_COLUMN


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's `kind`, `status` and number of data lines.

    `n_ragged` counts the lines whose field count differs from the header's.
    """
    path, kind = col("path"), col("kind")
    classified_files = files.withColumn(
        "kind",
        when(path.endswith(RESULT_SUFFIX), "result")
        .when(path.endswith(LOG_SUFFIX), "log")
        .otherwise("other"),
    ).withColumn("content", when(kind != "other", col("content")))

    required_col = when(kind == "result", VALUE_COLUMN).otherwise(TIMESTEPS_COLUMN)
    ragged_lines = F.filter(
        "data_lines", lambda line: size(text.split_fields(line)) != size("header")
    )
    # Compute the statistics before the join to avoid shuffling file contents.
    file_stats = with_header(classified_files).select(
        "path",
        "kind",
        array_contains("header", required_col).alias("has_column"),
        or_zero(array_size("data_lines")).cast("long").alias("n_lines"),
        or_zero(array_size(ragged_lines)).cast("long").alias("n_ragged"),
    )

    selected_files = select_result_files(files).select(
        "path", lit(True).alias("selected")
    )
    is_used = (kind == "log") | col("selected").isNotNull()
    status = (
        when(~is_used, "ignored")
        .when(col("has_column").isNull(), "empty")
        .when(~col("has_column"), "missing_column")
        .when(col("n_lines") == 0, "no_rows")
        .otherwise("ok")
    )
    return file_stats.join(selected_files, "path", "left").select(
        "path",
        "kind",
        status.alias("status"),
        *(when(is_used, col(name)).alias(name) for name in ("n_lines", "n_ragged")),
    )
