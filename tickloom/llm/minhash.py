"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

1. Sketch every text in one pass: a digest of its shingle set, LSH band keys and a packed signature.
2. Deduplicate identical sets to one representative, so exact duplicates add no further cost.
3. Treat representatives that share a band as candidates. Buckets with the same minimum id (the
   leader) form one neighbourhood, so a text is shuffled to it once however many bands it shares.
4. Split neighbourhoods into blocks of bounded size. Each task estimates similarity by popcount,
   verifies the likely pairs against their full sets, and emits only a spanning forest.
5. In multi-block neighbourhoods, compare the members still outside the largest component with every
   block. No candidate is missed, and cost stays linear for a huge cluster of near-duplicates. If
   there are many such members, an exact bound first prunes those that cannot form any new link.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.llm import arrays
from tickloom.llm.components import connected_components, with_root
from tickloom.llm.crowds import within_reach
from tickloom.llm.words import (
    split_batches_by_bytes,
    tokenize_on_whitespace,
    sanitize_text,
)
from tickloom.operators.skew import lookup_join
from tickloom.workspace import materialize

# Maximum probability that a pair exactly at the threshold shares no band.
BAND_MISS_RATE = 1e-5
# Candidates are verified unless their estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 5
# Fixed weight added to each document's shingle count, to limit the number of documents per block.
DOCUMENT_OVERHEAD = 1000
# With at least this many blocks of unconnected members, counting shingles is cheaper than pairing blocks.
CROWD_BLOCKS = 4

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>, signature array<long>"
_SHINGLE_SCHEMA = "doc_id long, component_id long, shingle long"


@dataclass(frozen=True)
class MinHash:
    """MinHash scheme for linking shingle sets whose Jaccard similarity is at least `threshold`.

    A shingle has `shingle_words` words. A signature keeps the low `bits` of `n_hashes` min-hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bits, self.n_hashes) < 1 or self.n_hashes % 64:
            raise ValueError("sizes must be positive, and n_hashes a multiple of 64")
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of integers, so pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies `BAND_MISS_RATE`."""
        sizes = np.arange(1, self.n_hashes + 1)
        miss_rates = (1 - self.threshold**sizes) ** (self.n_hashes // sizes)
        return int(sizes[miss_rates <= BAND_MISS_RATE].max(initial=1))

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate is verified exactly."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        return self.threshold - ESTIMATE_MARGIN * std_error

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and their offsets."""
        words = tokenize_on_whitespace(texts)
        *_, ngrams = arrays.ngram_hashes(
            words.hashes(), words.offsets, self.shingle_words
        )
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        shingles = ngrams[arrays.concat_ranges(words.offsets[1:] - counts, counts)]
        offsets = arrays.counts_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return shingles[is_first], np.searchsorted(np.flatnonzero(is_first), offsets)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each hash function, remixed so all bits are uniform."""
        seeds = arrays.mix64(
            np.arange(1, self.n_hashes + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        min_hashes = np.zeros((self.n_hashes, len(offsets) - 1), np.uint64)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        return arrays.mix64(np.ascontiguousarray(min_hashes.T) + seeds)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band of min-hashes."""
        rows = self.band_rows
        return (
            minima[:, : self.n_hashes // rows * rows]
            .reshape(len(minima), -1, rows)
            .sum(axis=2)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the min-hashes into 64-bit words, ordered by bit plane."""
        planes = [(minima >> bit & 1).astype(bool) for bit in range(self.bits)]
        return np.packbits(np.hstack(planes), axis=1).view(np.uint64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the min-hash match rate, corrected for b-bit collisions."""
        planes = (others ^ signature).reshape(
            len(others), self.bits, self.n_hashes // 64
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(
            axis=1
        )
        return 1 - n_mismatches / self.n_hashes / (1 - 0.5**self.bits)


def near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_shingles: int = 1_000_000
) -> DataFrame:
    """Cluster documents that are linked, directly or transitively, by similar shingle sets.

    Returns `doc_id`, `n_shingles`, `component_id` (the cluster's minimum `doc_id`) and `kept`
    (whether the row has that id) for every row. A task holds two blocks of about `block_shingles`.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle has
    one shingle. A null or blank text has none and is never linked. Rows with a null id are never
    linked either, and their `component_id` and `kept` are null. Rows with the same id count as one
    document. Texts are never truncated, and columns other than `doc_id` and `text` are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), sanitize_text())
    sketches = materialize(
        docs.mapInArrow(
            lambda batches: _compute_sketches(batches, scheme), _SKETCH_SCHEMA
        )
    )
    sketch_aggs = [
        first(name).alias(name) for name in ("n_shingles", "bands", "signature")
    ]
    representatives = materialize(
        sketches.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )

    candidates = _candidates(representatives, docs, block_shingles)
    members = candidates.select("*", inline("homes")).drop("homes")
    components = connected_components(
        _link_similar_documents(_assign_member_blocks(members), scheme)
    )
    # One row per member of a multi-block neighbourhood, without its sketch and text.
    memberships = members.filter(col("n_blocks") > 1).select(
        "leader", "doc_id", "n_shingles"
    )
    if not memberships.isEmpty():
        memberships = materialize(
            with_root(memberships, components, "doc_id", "component_id")
        )
        memberships = _get_unresolved_memberships(
            memberships, candidates, scheme, block_shingles
        )
        members = memberships.join(
            candidates.select("doc_id", "bands", "signature", "text"), "doc_id"
        )
        cross_block_edges = _link_similar_documents(
            _build_minor_component_block_pairs(members), scheme
        )
        components = connected_components(cross_block_edges.unionByName(components))

    roots = with_root(
        representatives.select("digest", "doc_id"), components, "doc_id", "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return sketches.join(roots.drop("doc_id"), "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per `near_duplicates` cluster, with all columns. Drop rows with a null id."""
    kept_ids = near_duplicates(docs, scheme).filter("kept").select("doc_id")
    return (
        docs.join(kept_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(*docs.columns)
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        shingles, offsets = scheme.shingle_sets(batch["text"])
        sizes = np.diff(offsets)
        minima = scheme.minima(shingles, offsets)
        hash_sums = [
            arrays.segment_sums(hashes, offsets)
            for hashes in (shingles, arrays.mix64(shingles))
        ]
        null_mask = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    [*map(bytes, np.column_stack(hash_sums))], pa.binary(), null_mask
                ),
                "bands": arrays.to_lists(scheme.bands(minima).view(np.int64)),
                "signature": arrays.to_lists(scheme.signatures(minima).view(np.int64)),
            }
        )


def _total_weight() -> Column:
    return F.sum(col("n_shingles") + DOCUMENT_OVERHEAD)


def _hash_block_id(count_col: str) -> Column:
    return pmod(xxhash64("doc_id", "leader"), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _candidates(
    representatives: DataFrame, docs: DataFrame, block_shingles: int
) -> DataFrame:
    """Return each candidate's sketch, text and neighbourhoods (`homes`: `leader`, `n_blocks`)."""
    bucket_entries = representatives.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    buckets = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = lookup_join(bucket_entries, buckets, ["bucket"]).select(
        "leader", "doc_id", "n_shingles"
    )
    members = materialize(members.distinct())
    block_counts = members.groupBy("leader").agg(
        ceil(_total_weight() / block_shingles).alias("n_blocks")
    )
    # The collected list is bounded: a document has at most one leader per band.
    neighbourhoods = (
        lookup_join(members, block_counts, ["leader"])
        .groupBy("doc_id")
        .agg(collect_list(struct("leader", "n_blocks")).alias("homes"))
    )
    candidates = neighbourhoods.join(representatives.drop("digest"), "doc_id").join(
        docs, "doc_id"
    )
    return materialize(candidates.dropDuplicates(["doc_id"]))


def _assign_member_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block, and replicate the leader to all blocks to connect them."""
    block_ids = when(
        col("doc_id") == col("leader"), _all_block_ids("n_blocks")
    ).otherwise(array(_hash_block_id("n_blocks")))
    return members.withColumn("block", explode(block_ids)).withColumns(
        {"probe_block": lit(0), "is_probe": lit(True), "component_id": col("doc_id")}
    )


def _get_unresolved_memberships(
    memberships: DataFrame, candidates: DataFrame, scheme: MinHash, block_shingles: int
) -> DataFrame:
    """Return the memberships that could still merge two components.

    The result includes the columns of `_find_unresolved_neighbourhoods`.
    """
    unresolved = _find_unresolved_neighbourhoods(memberships, block_shingles)
    oversized = unresolved.filter(col("n_probe_blocks") >= CROWD_BLOCKS)
    if not oversized.isEmpty():
        oversized_members = memberships.join(oversized, "leader", "left_semi")
        texts = (
            oversized_members.select("doc_id", "component_id")
            .distinct()
            .join(candidates, "doc_id")
        )
        shingles = texts.select("doc_id", "component_id", "text").mapInArrow(
            lambda batches: _explode_shingles(batches, scheme), _SHINGLE_SCHEMA
        )
        viable_members = within_reach(
            oversized_members, shingles, scheme.exact_threshold
        )
        memberships = materialize(
            memberships.join(oversized, "leader", "left_anti").unionByName(
                viable_members
            )
        )
        unresolved = _find_unresolved_neighbourhoods(memberships, block_shingles)
    return memberships.join(unresolved, "leader")


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], scheme: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        shingles, offsets = scheme.shingle_sets(batch["text"])
        exploded = batch.drop_columns("text").take(
            arrays.offsets_to_segment_ids(offsets)
        )
        yield exploded.append_column("shingle", pa.array(shingles.view(np.int64)))


def _find_unresolved_neighbourhoods(
    memberships: DataFrame, block_shingles: int
) -> DataFrame:
    """Find the neighbourhoods that contain more than one component.

    Returns the largest component (`main`), the block count for all members (`n_blocks`) and the
    block count for members outside that component (`n_probe_blocks`).
    """
    minor_weight = F.sum("weight") - F.max("weight")
    return materialize(
        memberships.groupBy("leader", "component_id")
        .agg(_total_weight().alias("weight"))
        .groupBy("leader")
        .agg(
            F.max(struct("weight", "component_id"))["component_id"].alias("main"),
            ceil(F.sum("weight") / block_shingles).alias("n_blocks"),
            ceil(minor_weight / block_shingles).alias("n_probe_blocks"),
        )
        .filter(col("n_probe_blocks") > 0)
    )


def _build_minor_component_block_pairs(members: DataFrame) -> DataFrame:
    """Pair each block of members outside the main component with every block of its neighbourhood."""
    targets = members.withColumn(
        "probe_block", explode(_all_block_ids("n_probe_blocks"))
    )
    targets = targets.withColumns(
        {"block": _hash_block_id("n_blocks"), "is_probe": lit(False)}
    )
    probes = (
        members.filter(col("component_id") != col("main"))
        .withColumn("block", explode(_all_block_ids("n_blocks")))
        .withColumns(
            {"probe_block": _hash_block_id("n_probe_blocks"), "is_probe": lit(True)}
        )
    )
    return targets.unionByName(probes)


def _link_similar_documents(block_pairs: DataFrame, scheme: MinHash) -> DataFrame:
    keys = "leader", "block", "probe_block"
    projected = block_pairs.select(
        *keys, "is_probe", "component_id", "bands", "signature", "text"
    )
    return materialize(
        projected.groupBy(*keys).applyInArrow(
            lambda block_pair: _find_spanning_edges(block_pair, scheme),
            "node long, root long",
        )
    )


def _find_spanning_edges(block_pair: pa.Table, scheme: MinHash) -> pa.Table:
    """Return spanning forest edges by comparing each probe with earlier rows in other components."""
    block_pair = block_pair.sort_by("is_probe")
    bands = arrays.to_matrix(block_pair["bands"])
    signatures = arrays.to_matrix(block_pair["signature"]).view(np.uint64)
    shingle_sets = _ShingleSets(block_pair["text"].combine_chunks(), scheme)
    initial_roots = block_pair["component_id"].to_numpy()
    roots = initial_roots.copy()
    min_estimate = scheme.least_estimate

    for row in np.flatnonzero(block_pair["is_probe"].to_numpy()):
        candidates = shingle_sets.within_reach(
            row, np.flatnonzero(roots[:row] != roots[row])
        )
        if not len(candidates):
            continue
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        estimates = scheme.estimate(signatures[row], signatures[candidates])
        pending = candidates[
            np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
        ]
        # Verify the highest estimates first, since one match lets us skip the rest of its component.
        batch_size = 1
        while len(pending):
            linked_roots = roots[
                [row, *shingle_sets.similar(row, pending[:batch_size])]
            ]
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
            pending = pending[batch_size:][roots[pending[batch_size:]] != roots[row]]
            batch_size *= 8

    changed = roots != initial_roots
    return pa.table({"node": initial_roots[changed], "root": roots[changed]})


class _ShingleSets:
    """The full shingle sets of a block pair's texts, for exact Jaccard comparison."""

    def __init__(self, texts: pa.Array, scheme: MinHash):
        shingles, offsets = scheme.shingle_sets(texts)
        self._codes, unique_shingles = arrays.factorize(shingles)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)
        self._marks = np.zeros(len(unique_shingles), np.int32)
        is_common = np.bincount(self._codes)[self._codes] > 1
        self._n_common = arrays.segment_sums(
            is_common.astype(np.int32), offsets
        ).astype(np.int64)
        self._threshold = scheme.exact_threshold

    def within_reach(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard upper bound with `row` meets the threshold.

        The bound assumes that any shingle found in more than one text could be shared.
        """
        return self._reaching(
            row, candidates, np.minimum(self._n_common[candidates], self._n_common[row])
        )

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose similarity to `row` meets the threshold, in integer arithmetic."""
        row_codes = self._codes[self._starts[row] :][: self._sizes[row]]
        sizes = self._sizes[candidates]
        self._marks[row_codes] = 1
        matches = self._marks[
            self._codes[arrays.concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marks[row_codes] = 0
        intersection = arrays.segment_sums(
            matches, arrays.counts_to_offsets(sizes)
        ).astype(np.int64)
        return self._reaching(row, candidates, intersection)

    def _reaching(
        self, row: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        union = self._sizes[candidates] + self._sizes[row] - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]
