"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The models grow with the corpus, so they stay distributed and are never collected:

1. Documents are hash-partitioned into blocks. Each block pre-aggregates its n-gram counts and sends
   them to the shard that owns the hash, so even a hot key adds only one entry per block to a shard.
2. Each shard sums the partial counts and sends the corpus totals back to every block.
3. Each block uses those totals to score all its tokens under both models.

Each message between a block and a shard is one compressed row rather than one row per n-gram.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm import arrays
from tickloom.llm.words import (
    Words,
    tokenize_unicode_words,
    split_batches_by_bytes,
    sanitize_text,
)

# Number of hash bits in an n-gram key. Key 0 is reserved for the total token count.
KEY_BITS = 56

_END_OF_TEXT = 2
_MESSAGE_SCHEMA = "block long, shard long, packed binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    prior: float = 500.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Score each document under a model of the `doc_id`s in `target` versus a whole-corpus model.

    Returns `doc_id`, `n_tokens`, `target_loss` and `background_loss` in bits per token, and
    `score` (`target_loss - background_loss`). A lower score means closer to the target.

    The models differ only in their training data. Both count all n-grams up to `order` over a
    shared vocabulary: the corpus's lowercased words, its punctuation runs and an end-of-text token.
    Unigrams use add-one smoothing, and each context gets `prior` pseudo-counts from the next lower
    order. Background counts are scaled to the target's size so smoothing affects both equally. A
    document's own counts are excluded when scoring it, but those of its duplicates are not, so
    deduplicate first.

    Texts are never truncated; a null or empty text is just the end-of-text token. Every row is
    counted and scored, including duplicates and rows with a null id. With no target documents, all
    scores are 0. Other columns are ignored. Scale `block_bytes` (text bytes per task) with the
    square root of the corpus size to avoid many tiny messages between blocks and shards.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    docs = docs.select(col("doc_id").cast("long"), sanitize_text())
    n_words, text_bytes = (
        docs.mapInArrow(_extract_distinct_words, "word long, size long")
        .agg(count_distinct("word"), zeroifnull(F.sum("size")))
        .first()
    )
    n_blocks = text_bytes // block_bytes + 1
    n_shards = math.ceil(n_blocks * order / 6)

    # Union the target ids in as rows with null text to avoid joining them to the documents.
    rows = docs.unionByName(target.select(col("doc_id").cast("long")).dropna(), True)
    partition_hash = xxhash64("doc_id", when(col("doc_id").isNull(), col("text")))
    blocks = rows.withColumn("block", pmod(partition_hash, lit(n_blocks))).groupBy(
        "block"
    )
    counts = blocks.applyInArrow(
        lambda block: _count_ngrams(block, order, n_shards), _MESSAGE_SCHEMA
    )
    totals = counts.groupBy("shard").applyInArrow(_aggregate_counts, _MESSAGE_SCHEMA)
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(
        lambda block, messages: _score_block(
            block, messages, order, prior, n_words + 1
        ),
        _SCORE_SCHEMA,
    )


def _words(texts: pa.Array) -> Words:
    return tokenize_unicode_words(texts, punctuation=True)


def _extract_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct word hashes, plus a separate row with its size in bytes."""
    schema = pa.schema({"word": pa.int64(), "size": pa.int64()})
    for batch in batches:
        hashes = [
            _words(chunk["text"]).hashes() for chunk in split_batches_by_bytes([batch])
        ]
        words = pa.chunked_array(hashes, pa.uint64()).unique().view(pa.int64())
        yield pa.record_batch([words, pa.nulls(len(words), pa.int64())], schema)
        yield pa.record_batch([[None], [batch.nbytes]], schema)


class _Block:
    """A block's tokenized documents. `codes[k]` indexes each (k + 1)-gram in the sorted `keys`."""

    def __init__(self, rows: pa.Table, order: int):
        docs = rows.filter(rows["text"].is_valid())
        target_ids = rows["doc_id"].filter(rows["text"].is_null()).combine_chunks()
        words = _words(docs["text"].combine_chunks())
        tokens = np.insert(words.hashes(), words.offsets[1:], _END_OF_TEXT)
        self.doc_ids = docs["doc_id"]
        self.sizes = np.diff(words.offsets) + 1
        self.offsets = arrays.counts_to_offsets(self.sizes)
        self.in_target = np.repeat(
            pc.is_in(self.doc_ids, target_ids).to_numpy(), self.sizes
        )

        ngrams = np.concatenate([*arrays.ngram_hashes(tokens, self.offsets, order)])
        keys, codes = np.unique(
            np.maximum(ngrams >> 64 - KEY_BITS, 1), return_inverse=True
        )
        self.keys = np.insert(keys, 0, 0)
        self.codes = codes.reshape(order, -1) + 1


def _pack(matrix: np.ndarray) -> bytes:
    """Compress unsigned integers, byte-shuffling them first so small values compress well."""
    planes = np.ascontiguousarray(matrix, "<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: pa.Scalar, n_rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(planes.T).view("<u8").reshape(n_rows, -1)


def _count_ngrams(rows: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Return one message per shard with the block's delta-encoded keys and both models' counts."""
    block = _Block(rows, order)
    entries = np.empty((3, len(block.keys)), np.uint64)
    for counts, codes in zip(
        entries[1:], (block.codes[:, block.in_target], block.codes)
    ):
        counts[:] = np.bincount(codes.ravel(), minlength=len(counts))
        counts[0] = codes.shape[1]
    shards, starts = np.unique(
        block.keys // -(-(1 << KEY_BITS) // n_shards), return_index=True
    )
    offsets = np.append(starts, len(block.keys))
    entries[0] = block.keys - arrays.previous(block.keys, offsets, 0)
    return pa.table(
        {
            "block": pa.repeat(rows["block"][0], len(shards)),
            "shard": shards.astype(np.int64),
            "packed": [
                _pack(entries[:, start:end]) for start, end in pairwise(offsets)
            ],
        }
    )


def _aggregate_counts(messages: pa.Table) -> pa.Table:
    """Sum a shard's partial counts and return the totals for each message's keys, in order."""
    partials = [_unpack(packed, 3) for packed in messages["packed"]]
    codes, unique_keys = arrays.factorize(
        np.concatenate([deltas.cumsum() for deltas, *_ in partials])
    )
    codes = np.split(
        codes,
        np.cumsum([partial.shape[1] for partial in partials[:-1]], dtype=np.int64),
    )
    totals = np.zeros((len(unique_keys), 2), np.uint64)
    for block_codes, partial in zip(codes, partials):
        totals[block_codes] += partial[1:].T
    packed_totals = [_pack(totals[block_codes].T) for block_codes in codes]
    return messages.drop_columns("packed").append_column("packed", [packed_totals])


def _score_block(
    rows: pa.Table, messages: pa.Table, order: int, prior: float, vocabulary_size: int
) -> pa.Table:
    block = _Block(rows, order)
    totals = np.hstack(
        [_unpack(packed, 2) for packed in messages.sort_by("shard")["packed"]]
    )
    # In the arrays below, row 0 is the target model and row 1 is the background model.
    scale = np.array([[1], [totals[0, 0] / max(totals[1, 0], 1)]])
    in_model = np.vstack([block.in_target, np.ones_like(block.in_target)])
    doc_indices = arrays.offsets_to_segment_ids(block.offsets)

    context_counts = (totals[:, :1] - in_model * block.sizes[doc_indices]) * scale
    probabilities = 1 / vocabulary_size
    weight = vocabulary_size
    for ngram_order, codes in enumerate(block.codes, 1):
        doc_ngram_codes, _ = arrays.factorize(codes * len(block.sizes) + doc_indices)
        counts = (
            totals[:, codes] - in_model * np.bincount(doc_ngram_codes)[doc_ngram_codes]
        ) * scale
        probabilities = (counts + weight * probabilities) / (context_counts + weight)
        if ngram_order == 1:
            n_texts = counts.T[block.offsets[1:] - 1]
        # Each n-gram is the next token's context. The start-of-text count equals the end-of-text count.
        context_counts = arrays.previous(counts.T, block.offsets, n_texts).T
        weight = prior

    target_loss, background_loss = (
        arrays.segment_sums(-np.log2(probabilities).T, block.offsets).T / block.sizes
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.sizes,
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
    )
