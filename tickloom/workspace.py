"""Persist intermediate results to shared storage so they survive executor loss."""

import gc
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.filesystem import Folder

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"{tempfile.gettempdir()}/tickloom-{uuid.uuid4().hex}"
        Folder(spark, root).create_temporary()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when its `scratch_scope` or the application exits."""
    path = f"{shared_root(spark)}/tickloom-{purpose}-{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    folder.create_temporary()
    if scope := _active_scratch_scope.get():
        scope.callback(folder.remove)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the context."""
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as Parquet to a new folder and return a DataFrame that reads it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch folder so it can be reused without recomputation.

    Parquet enables column pruning for each reader and gives the optimizer an accurate table size.
    """
    return save(df, f"{scratch_folder(df.sparkSession, 'table')}/rows", partition_by)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitions and the row order within them."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def trigger_spark_cleanup(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files and checkpoints that no DataFrame references anymore.

    Spark detects them only during garbage collection, which an idle JVM may delay for 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()
