"""Parquet tables with incremental updates and atomic commits.

Files are immutable. An update writes new rows, and tombstones for the keys that it replaces, as new
parts, and then publishes a small manifest that lists the active parts. If a job fails before that,
the previous snapshot remains readable. Assumes a single writer.

    <root>/<table>/part=<sequence>-<id>/[period=<n>/][bucket=<n>/]*.parquet
    <root>/_manifests/<version>.json
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tickloom.errors import DataError
from tickloom.filesystem import Folder
from tickloom.operators.skew import lookup_join
from tickloom.sources.layout import Layout

FORMAT_VERSION = 2
# A snapshot remains readable for this many commits.
MAX_RETAINED_VERSIONS = 10


class Table(NamedTuple):
    """A stored table's definition. Rows with the same non-nullable `key` are replaced together."""

    name: str
    key: tuple[str, ...]
    schema: str
    layout: Layout = Layout()


class Store:
    """The latest committed snapshot of the tables under `root`, plus this instance's changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        # Maps each part path written by this instance to the last version that referenced it.
        self._own_parts: dict[str, int] = {}
        initial = {
            "format": FORMAT_VERSION,
            "version": 0,
            "sequence": 0,
            "tables": {},
            "notes": {},
        }
        self._state = next(self._latest_states(1), initial)
        if self._state.get("format") != FORMAT_VERSION:
            raise DataError(
                f"the store in {self.root} has an older layout; fill a new one"
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def notes(self) -> dict:
        """Small JSON metadata values that are committed along with the tables."""
        return self._state["notes"]

    def has(self, table: Table) -> bool:
        """Return whether any rows have been written to the table."""
        return bool(self._parts(table, "rows"))

    def read(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Return a snapshot of the table. Later changes do not affect the result.

        `predicate` may reference key and partition columns. It prunes both tombstones and rows.
        """
        return self._live_rows(table, "", predicate)

    def lookup(
        self, table: Table, df: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the stored rows that match `df` on `join_keys`, which default to the table key.

        Only the partitions and sort key ranges that can contain matches are scanned.
        """
        if not self.has(table):
            return self.read(table)
        join_keys = list(join_keys or table.key)
        stored_df = self.read(table, table.layout.within(join_keys).around(df))
        keys_df = df.select(*join_keys).distinct()
        return lookup_join(stored_df, keys_df, join_keys, "left_semi").select(
            *stored_df.columns
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from storage."""
        part = self._next_part()
        schema = StructType.fromDDL(table.schema)
        self._write(table, "rows", part, df.to(schema))
        return self._scan(table, "rows", part).select(*schema.names)

    def retire(self, table: Table, keys_df: DataFrame) -> None:
        """Soft-delete all existing rows with these keys by writing tombstones."""
        self._retire(table, self._next_part(), keys_df)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Write rows, replacing all existing rows with the same keys, and return them as stored."""
        had_rows = self.has(table)
        tombstone_part = self._next_part()
        stored_df = self.append(table, df)
        if had_rows:
            self._retire(table, tombstone_part, stored_df)
        return stored_df

    def compact(self) -> None:
        """Compact each updated table into a single part, so that reads need no tombstone join."""
        for table, sizes in self._part_sizes():
            if len(sizes) > 1:
                self._merge_from(table, "")

    def fold_updates(self, min_parts: int) -> None:
        """Run size-tiered compaction on each table's newest parts.

        Parts are merged if there are at least `min_parts` and none holds over half of their rows.
        A rewritten row then moves to a part at least twice as large, so n rows cause about
        n log n writes regardless of batch size.
        """
        for table, sizes in self._part_sizes():
            row_counts = list(sizes.values())
            for i, part in enumerate(list(sizes)[: max(len(sizes) - min_parts + 1, 0)]):
                if 2 * max(row_counts[i:]) <= sum(row_counts[i:]):
                    self._merge_from(table, part)
                    break

    def commit(self) -> None:
        """Commit all changes atomically. Fails if another writer has committed in the meantime."""
        state = {**self._state, "version": self.version + 1}
        manifest_name = f"{state['version']:012d}.json"
        temp_name = f"{uuid.uuid4().hex}.draft"
        self._manifests.publish_text(manifest_name, temp_name, json.dumps(state))
        self._state = state
        for path in self._own_parts.keys() & self._listed_parts(state):
            self._own_parts[path] = self.version

    def remove_own_unused_parts(
        self, kept_versions: int = MAX_RETAINED_VERSIONS
    ) -> None:
        """Delete the parts written by this instance that no retained version references."""
        for path in self._own_parts.keys() - self._listed_parts(self._state):
            if self._own_parts[path] <= self.version - kept_versions:
                Folder(self.spark, path).remove()
                del self._own_parts[path]

    def unused_parts(self, kept_versions: int = MAX_RETAINED_VERSIONS) -> list[str]:
        """List deletable part paths: those from any run that no retained version references."""
        table_paths = (f"{self.root}/{name}" for name in self._state["tables"])
        paths = {
            f"{base}/{name}"
            for base in table_paths
            for name in Folder(self.spark, base).names()
        }
        unreferenced = paths - self._listed_parts(
            self._state, *self._latest_states(kept_versions)
        )
        return sorted(
            path for path in unreferenced if path.rpartition("/")[2].startswith("part=")
        )

    def _latest_states(self, limit: int) -> Iterator[dict]:
        file_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        return (
            json.loads(self._manifests.read_text(name))
            for name in file_names[::-1][:limit]
        )

    def _listed_parts(self, *states: dict) -> set[str]:
        return {
            f"{self.root}/{name}/part={part}"
            for state in states
            for name, entry in state["tables"].items()
            for part in (*entry["rows"], *entry["retired"])
        }

    def _parts(self, table: Table, part_type: str) -> dict[str, int]:
        """Return the row count of each data (`rows`) or tombstone (`retired`) part."""
        empty_entry = {**table._asdict(), "rows": {}, "retired": {}}
        return self._state["tables"].setdefault(table.name, empty_entry)[part_type]

    def _part_sizes(self) -> Iterator[tuple[Table, dict[str, int]]]:
        for name, entry in self._state["tables"].items():
            table = Table(
                name, tuple(entry["key"]), entry["schema"], Layout(*entry["layout"])
            )
            yield table, dict(sorted((entry["rows"] | entry["retired"]).items()))

    def _next_part(self) -> str:
        self._state["sequence"] += 1
        return f"{self._state['sequence']:012d}-{uuid.uuid4().hex[:12]}"

    def _retire(self, table: Table, part: str, keys_df: DataFrame) -> None:
        """Write tombstones only for keys in older parts, so that new keys add no join to reads."""
        if self.has(table):
            predicate = table.layout.around(keys_df) & (col("part") < part)
            existing_df = (
                self._scan(table, "rows")
                .filter(predicate)
                .select(*table.key)
                .distinct()
            )
            matched_df = existing_df.join(
                keys_df.select(*table.key).distinct(), list(table.key), "left_semi"
            )
            self._write(table, "retired", part, matched_df)

    def _merge_from(self, table: Table, min_part: str) -> None:
        live_df = self._live_rows(table, min_part)
        tombstones_df = self._scan(table, "retired", min_part)
        has_tombstones = any(part >= min_part for part in self._parts(table, "retired"))
        for parts in (self._parts(table, "rows"), self._parts(table, "retired")):
            for part in [part for part in parts if part >= min_part]:
                del parts[part]
        if has_tombstones:
            self.retire(table, tombstones_df)
        self.append(
            table, live_df if table.layout.folders() else live_df.hint("rebalance")
        )

    def _live_rows(
        self, table: Table, min_part: str, predicate: Column | None = None
    ) -> DataFrame:
        predicate = lit(True) if predicate is None else predicate
        df = self._scan(table, "rows", min_part).filter(predicate)
        if self._parts(table, "retired"):
            tombstones_df = self._scan(table, "retired", min_part).filter(predicate)
            deleted_keys_df = tombstones_df.groupBy(*table.key).agg(
                F.max("part").alias("since")
            )
            is_live = col("since").isNull() | (col("part") > col("since"))
            df = lookup_join(df, deleted_keys_df, table.key, "left").filter(is_live)
        return df.select(*StructType.fromDDL(table.schema).names)

    def _write(self, table: Table, part_type: str, part: str, df: DataFrame) -> None:
        path = f"{self.root}/{table.name}/part={part}"
        metrics = Observation()
        if partition_cols := table.layout.folders():
            # Rebalancing coalesces a small partition into one file and splits a large one.
            df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
        df = df.observe(metrics, count("*").alias("n_rows"))
        if table.layout.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, table.layout.sorted_by)
        df.write.partitionBy(*partition_cols).parquet(path)
        self._own_parts[path] = self.version
        if n_rows := metrics.get["n_rows"]:
            self._parts(table, part_type)[part] = n_rows

    def _scan(self, table: Table, part_type: str, min_part: str = "") -> DataFrame:
        """Read the parts of one type from `min_part` onward, including their partition columns."""
        partition_ddl = "".join(f", {name} bigint" for name in table.layout.folders())
        schema = f"{table.schema}, part string{partition_ddl}"
        base = f"{self.root}/{table.name}"
        if paths := [
            f"{base}/part={p}" for p in self._parts(table, part_type) if p >= min_part
        ]:
            return (
                self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
            )
        return self.spark.createDataFrame([], schema).limit(0)
