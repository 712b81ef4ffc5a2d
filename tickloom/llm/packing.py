"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap of g free tokens. Each piece is placed to
minimize the sum of N(g) squared. This keeps every gap size available, so most sequences end exactly
full. The published algorithm assumes an unbounded stream and opens sequences eagerly. Shards are
finite, so this version opens a new sequence only when a piece fits in no open one.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tickloom.llm.token_ids import tokenize_into_pieces

_BATCH_ROWS = 512


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    shard_bytes: int = 64 << 20,
) -> DataFrame:
    """Tokenize all documents and pack their pieces into sequences of at most `capacity` tokens.

    Returns the columns of `tokenize_into_pieces`, plus `sequence_id` and the piece's `offset` in
    that sequence. Only documents longer than a sequence are split. Pieces are hash-partitioned into
    shards covering about `shard_bytes` of text. Each shard is packed in one pass, longest piece
    first with ties broken by id, so the result does not depend on the input partitioning.

    A null or empty text yields only `end_id`. Every row is packed, including duplicates and rows
    with a null id. Columns other than `doc_id` and `text` are ignored. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    text_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
    n_shards = text_bytes // shard_bytes + 1
    # Each task caches the words it has encoded, so a few large tasks are faster than many small ones.
    n_tasks = max(n_shards // 4, docs.sparkSession.sparkContext.defaultParallelism)
    pieces = tokenize_into_pieces(
        docs.coalesce(n_tasks), tokenizer_path, capacity, end_id
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return (
        pieces.withColumn(
            "shard", pmod(xxhash64("doc_id", "piece", "ids"), lit(n_shards))
        )
        .repartitionById(n_shards, col("shard").cast("int"))
        .sortWithinPartitions("shard", desc("length"), "doc_id", "piece", "ids")
        .mapInArrow(lambda batches: _assign_sequences(batches, capacity), schema)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `ids`, `length`, `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("length"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


class SumOfSquaresPacker:
    """Tracks the open sequences of one shard. Ties between placements go to the tightest fit."""

    def __init__(self, capacity: int):
        self._capacity, self._n_opened = capacity, 0
        self._with_gap = defaultdict(list)
        # Cost delta of removing or adding a sequence at each gap size. Full sequences do not count.
        self._leaving = np.full(capacity + 1, np.inf)
        self._reaching = np.ones(capacity + 1)
        self._reaching[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence number and the piece's offset."""
        cost_deltas = (
            self._leaving[length:] + self._reaching[: self._capacity + 1 - length]
        )
        gap = length + int(cost_deltas.argmin())
        if self._with_gap[gap]:
            sequence = self._with_gap[gap].pop()
            self._recount(gap)
        else:
            sequence, gap = self._n_opened, self._capacity
            self._n_opened += 1
        if gap > length:
            self._with_gap[gap - length].append(sequence)
            self._recount(gap - length)
        return sequence, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else np.inf
        self._reaching[gap] = 1 + 2 * count


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches so those returned to Spark stay small, since each piece is a large row."""
    for batch in batches:
        yield from (
            batch.slice(start, _BATCH_ROWS)
            for start in range(0, len(batch), _BATCH_ROWS)
        )


def _assign_sequences(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    current_shard = packer = None
    for batch in _split_batches(batches):
        shards = batch["shard"].to_numpy()
        placements = np.empty((2, len(batch)), np.int64)
        for row, (shard, length) in enumerate(zip(shards, batch["length"].to_pylist())):
            if shard != current_shard:
                current_shard = shard
                packer = SumOfSquaresPacker(capacity)
            placements[:, row] = packer.place(length)
        yield (
            batch.drop_columns("shard")
            .append_column("sequence_id", pa.array(shards << 32 | placements[0]))
            .append_column("offset", pa.array(placements[1]))
        )
