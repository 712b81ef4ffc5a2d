"""Streaming job over completed training logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from tickloom.operators.training_logs import (
    agent_name,
    get_final_values,
    select_log_files,
    parse_logs,
)
from tickloom.sources.store import Store, Table
from tickloom.streaming.base import TableStream


class TrainingStatusStream(TableStream):
    """Track summary statistics of each metric's final value per agent type.

    Each log arrives once as a complete file, so batches are merged into the stored aggregates
    without retaining history.
    """

    source = "run_files"
    result = Table(
        "training_status",
        ("agent", "metric"),
        """agent string, metric string, n_runs bigint, mean_final double, min_final double,
        max_final double, max_path string""",
    )

    def update(self, store: Store, batch: DataFrame) -> None:
        run_summaries = get_final_values(parse_logs(select_log_files(batch))).select(
            agent_name(),
            "metric",
            lit(1).alias("n_runs"),
            *(
                col("value").alias(name)
                for name in ("mean_final", "min_final", "max_final")
            ),
            col("path").alias("max_path"),
            lit(True).alias("is_new"),
        )
        weighted_mean = F.sum(col("n_runs") * col("mean_final")) / F.sum("n_runs")
        top_run = F.min(struct((-col("max_final")).alias("shortfall"), "max_path"))
        metric_stats = (
            run_summaries.unionByName(store.read(self.result), allowMissingColumns=True)
            .groupBy(*self.result.key)
            .agg(
                F.sum("n_runs").alias("n_runs"),
                weighted_mean.alias("mean_final"),
                F.min("min_final").alias("min_final"),
                F.max("max_final").alias("max_final"),
                top_run["max_path"].alias("max_path"),
                bool_or("is_new").alias("changed"),
            )
        )
        store.upsert(self.result, metric_stats.filter("changed"))
