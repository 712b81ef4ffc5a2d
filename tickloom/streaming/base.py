"""Base class for streaming jobs, with one commit per micro-batch and checkpoint recovery."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.store import Store, Table
from tickloom.sources.tables import LandingZone
from tickloom.workspace import scratch_scope


class TableStream(ABC):
    """Reads the landing table `source` as a stream and maintains the stored table `result`.

    `folder` is the root of a `Store` and also holds the checkpoint. Reuse it to resume. All job
    state is kept in that store, because Spark's own state could never be evicted when data can be
    arbitrarily late.
    """

    source: str
    result: Table
    # Each batch adds parts that later reads must list, so compact once this many have similar sizes.
    parts_per_merge = 8

    def __init__(
        self, landing: LandingZone, folder: str, files_per_batch: int | None = None
    ):
        self.landing = landing
        self.folder = folder
        self.files_per_batch = files_per_batch

    def describe(self) -> str:
        """Identify the job and all settings that affect its result. A folder is tied to this ID."""
        return self.result.name

    @abstractmethod
    def update(self, store: Store, batch_df: DataFrame) -> None:
        """Stage the changes for one micro-batch."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the stream with a Spark trigger, such as `processingTime="1 minute"`."""
        store = self.store()
        if (owner := store.notes.get("job", self.describe())) != self.describe():
            raise ValueError(f"{self.folder} belongs to the stream of {owner}")
        return (
            self.landing.stream(self.source, self.files_per_batch)
            .writeStream.foreachBatch(partial(self.commit_batch, store))
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest committed result."""
        return self.store().read(self.result)

    def store(self) -> Store:
        """Open the job's store at its latest committed version."""
        return Store(self.landing.spark, self.folder)

    def commit_batch(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch exactly once by committing its ID atomically with its changes."""
        if store.notes.get("batch_id") == batch_id:
            return
        with scratch_scope():
            self.update(store, batch_df)
        store.fold_updates(self.parts_per_merge)
        store.notes.update(job=self.describe(), batch_id=batch_id)
        store.commit()
        store.remove_own_unused_parts()
