"""Parse and compare training logs, whose schemas vary from file to file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_overlap,
    avg,
    col,
    concat_ws,
    count,
    get,
    inline,
    lit,
    max_by,
    nullif,
    posexplode,
    regexp_extract,
    stddev_samp,
    struct,
    transform,
    when,
)

from tickloom.errors import DataError
from tickloom.functions import text
from tickloom.functions.series import SeriesSpec
from tickloom.operators.ordering import summarize_with_median
from tickloom.operators.run_results import (
    experiment_folder,
    is_named_directly,
    with_header,
    with_root,
)

# Log file suffix, timestep column, and the metrics compared by default.
LOG_SUFFIX = "/progress.csv"
TIMESTEPS_COLUMN = "time/total_timesteps"
DEFAULT_METRICS = (
    "train/reward_mean",
    "train/loss",
    "train/value_loss",
    "train/entropy_loss",
    "train/approx_kl",
    "train/explained_variance",
)
SMOOTHING_WINDOW = 3

# Metrics joined to an experiment's backtest results, keyed by output column name.
OUTCOME_METRICS = {
    "final_reward": "train/reward_mean",
    "final_value_loss": "train/value_loss",
}

_METRIC_POINTS = SeriesSpec(("path", "metric"), "row_no")


def select_log_files(files: DataFrame) -> DataFrame:
    """Filter experiment files to training logs."""
    return with_root(files).filter(
        col("path").endswith(LOG_SUFFIX) | is_named_directly()
    )


def agent_name() -> Column:
    """Extract the agent name from the log's parent directory."""
    return text.get_path_segment("path", -2).alias("agent")


def log_label() -> Column:
    """`<exp>/<agent>` for `<exp>/results/<agent>/progress.csv`, or else the agent alone."""
    experiment = nullif(text.get_path_segment("path", -4), lit(""))
    return concat_ws("/", experiment, agent_name()).alias("label")


def require_metrics(logs: DataFrame, metrics: Sequence[str]) -> None:
    """Raise `DataError` if no log header contains any of `metrics`."""
    requested_metrics = lit(list(metrics)).cast("array<string>")
    if with_header(logs).filter(arrays_overlap("header", requested_metrics)).isEmpty():
        raise DataError(f"no log has any of the metrics {list(metrics)}")


def parse_logs(logs: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Parse logs into one row per file, data line and metric, keeping only finite values.

    Column indexes are resolved once per header, so only the requested `metrics` are parsed.
    """

    def is_selected_metric(column: Column) -> Column:
        is_first_occurrence = (
            array_position("header", column.metric) == column.place + 1
        )
        is_metric = is_first_occurrence & ~column.metric.isin("", TIMESTEPS_COLUMN)
        return (
            is_metric if metrics is None else is_metric & column.metric.isin(*metrics)
        )

    columns = transform(
        "header", lambda name, index: struct(name.alias("metric"), index.alias("place"))
    )
    headers = with_header(logs).select(
        "path",
        text.find_field_index("header", TIMESTEPS_COLUMN).alias("timesteps_at"),
        F.filter(columns, is_selected_metric).alias("columns"),
        "data_lines",
    )
    return (
        headers.select("*", posexplode("data_lines").alias("row_no", "line"))
        .withColumn("fields", text.split_fields("line"))
        .withColumn("timesteps", text.parse_count(get("fields", "timesteps_at")))
        .select(
            "path", col("row_no").cast("long"), "timesteps", "fields", inline("columns")
        )
        .withColumn("value", text.parse_decimal(get("fields", "place")))
        .filter(col("value").isNotNull())
        .select("path", "row_no", "metric", "timesteps", "value")
    )


def smooth_metrics(points: DataFrame, window_size: int = SMOOTHING_WINDOW) -> DataFrame:
    """Drop rows with null `timesteps` and add `smoothed`, the trailing mean in file order."""
    window_spec = _METRIC_POINTS.trailing(max(window_size, 1))
    valid_points = points.filter(col("timesteps").isNotNull())
    return valid_points.withColumn("smoothed", avg("value").over(window_spec))


def get_final_values(points: DataFrame, value_col: str = "value") -> DataFrame:
    """Return the last value of `value_col` for each file and metric."""
    return points.groupBy("path", "metric").agg(
        max_by(value_col, "row_no").alias("value")
    )


def compute_metric_bands(points: DataFrame) -> DataFrame:
    """Compute summary statistics across all files per agent, metric and timestep.

    Timesteps repeated by a restarted run are deduplicated, keeping the last line.
    """
    latest_points = (
        points.filter(col("timesteps").isNotNull())
        .groupBy("path", "metric", "timesteps")
        .agg(max_by("value", "row_no").alias("value"))
        .select(agent_name(), "metric", "timesteps", "value")
    )
    return summarize_with_median(
        latest_points,
        ("agent", "metric", "timesteps"),
        "value",
        lambda median: [
            count("*").alias("n_runs"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            median.alias("median_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        ],
    )


def training_versus_backtest(logs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join each agent's final smoothed metrics to its experiment's `run_summary` output."""
    path_regex = r"(?s)\A(.*)/results/[^/]*/[^/]*\z"
    agent_logs = logs.filter(col("path").rlike(path_regex))
    points = smooth_metrics(parse_logs(agent_logs, list(OUTCOME_METRICS.values())))
    final_metrics = points.groupBy("path").agg(
        *(
            max_by("smoothed", when(col("metric") == metric, col("row_no"))).alias(name)
            for name, metric in OUTCOME_METRICS.items()
        )
    )
    result_cols = ("final_return_pct", "max_drawdown_pct")
    return (
        agent_logs.select(
            "path", regexp_extract("path", path_regex, 1).alias("folder"), agent_name()
        )
        .join(final_metrics, "path", "left")
        .join(
            summaries.select(experiment_folder().alias("folder"), *result_cols),
            "folder",
            "left",
        )
        .select("path", "folder", "agent", *OUTCOME_METRICS, *result_cols)
    )
