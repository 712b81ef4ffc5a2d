"""Detect near-duplicate embeddings using one HNSW index per shard.

Identical vectors are deduplicated first. The remaining vectors of each label are hash-partitioned
into shards of bounded size, and each shard is indexed once. Every shard then queries every shard
with the same label, increasing the beam width until a recall audit against brute force passes.
Matches are verified in double precision. Tasks emit link counts and a spanning forest instead of
all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm import arrays
from tickloom.llm.components import connected_components, with_root
from tickloom.llm.hnsw import MAX_LINKS, NO_NODE, Graph
from tickloom.workspace import materialize

# The index uses single precision, so its matches may fall this far below the threshold.
_COSINE_TOLERANCE = 1e-4
_ROWS_PER_BLOCK = 256

_INDEX_SCHEMA = (
    "vec_id long, copies long, vector array<double>, node int, links array<int>"
)
_SEARCH_RESULT_SCHEMA = (
    "node long, root long, n_links long, beam long, n_audited long, recall double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    The beam width starts at `first_beam` and doubles until a sample of `audit_queries` vectors from
    each shard reaches `min_recall`. If `widest_beam` is not enough, search falls back to brute force.
    """

    threshold: float = 0.95
    shard_size: int = 8192
    first_beam: int = 32
    widest_beam: int = 512
    audit_queries: int = 256
    min_recall: float = 0.99


class DeduplicationResult(NamedTuple):
    """Per-vector deduplication results and per-search audits (`beam`, `n_audited`, `recall`)."""

    vectors: DataFrame
    audits: DataFrame


def embedding_duplicates(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DeduplicationResult:
    """Link similar `embedding` vectors within each `label` and find their connected components.

    Returns `vec_id`, `n_links` (the number of other vectors linked directly), `component_id` (the
    smallest `vec_id` in the component) and `kept` (true for the vector with that id).

    Identical vectors are always linked, and vectors of different lengths never are. A vector gets
    no links if it is null, empty or zero, has a null or non-finite element, or has no label. Rows
    without an id have null `component_id` and `kept`. Duplicate rows are counted and returned once.
    Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    is_valid &= col("label").isNotNull() & col("vec_id").isNotNull()
    digest = struct(xxhash64("label", vector), xxhash64(vector, "label"))
    rows = embeddings.select(
        col("vec_id").cast("long"),
        "label",
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    ).dropDuplicates(["vec_id", "digest"])
    first_values = [first(name).alias(name) for name in ("label", "vector")]
    unique_vectors = materialize(
        rows.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"), *first_values)
    )

    search_results = materialize(_query_all_shards(unique_vectors, config))
    degrees = search_results.groupBy(col("node").alias("vec_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    components_by_digest = with_root(
        unique_vectors.join(degrees, "vec_id", "left"),
        connected_components(search_results),
        "vec_id",
        "component_id",
    ).select(
        "digest", "component_id", (zeroifnull("n_links") + col("copies") - 1).alias("n")
    )
    component_id = coalesce("component_id", "vec_id")
    vectors = rows.join(materialize(components_by_digest), "digest", "left").select(
        "vec_id",
        zeroifnull("n").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )
    return DeduplicationResult(
        vectors, search_results.select("beam", "n_audited", "recall").dropna()
    )


def _query_all_shards(unique_vectors: DataFrame, config: SearchConfig) -> DataFrame:
    """Index each shard and compare all shard pairs within a label, including self-pairs."""
    unique_vectors = unique_vectors.withColumn(
        "family", xxhash64("label", size("vector"))
    )
    n_shards = ceil(count("*") / config.shard_size).alias("n_shards")
    graphs = (
        unique_vectors.join(
            materialize(unique_vectors.groupBy("family").agg(n_shards)), "family"
        )
        .withColumn("shard", pmod(xxhash64("vec_id"), col("n_shards")))
        .select("family", "n_shards", "shard", "vec_id", "copies", "vector")
        .groupBy("family", "shard")
        .applyInArrow(
            _build_shard_index,
            f"family long, n_shards long, shard long, {_INDEX_SCHEMA}",
        )
    )
    return (
        graphs.withColumn("other", explode(sequence(lit(0), col("n_shards") - 1)))
        .withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
        .groupBy("family", "low", "high")
        .applyInArrow(lambda rows: _compare_shards(rows, config), _SEARCH_RESULT_SCHEMA)
    )


def _normalize_vectors(rows: pa.Table) -> np.ndarray:
    vectors = arrays.to_matrix(rows["vector"])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard_index(rows: pa.Table) -> pa.Table:
    """Build the HNSW graph and append each vector's `node` id and `links`, bottom layer first."""
    rows = rows.take(
        np.argsort(arrays.mix64(rows["vec_id"].to_numpy().view(np.uint64)))
    )
    layers = Graph.build(_normalize_vectors(rows).astype(np.float32)).layers[::-1]
    nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
    links = pa.ListArray.from_arrays(
        arrays.counts_to_offsets(np.bincount(nodes) * MAX_LINKS),
        np.vstack(layers)[np.argsort(nodes, kind="stable")].ravel(),
    )
    indexed_rows = rows.append_column("node", pa.array(range(len(rows)), pa.int32()))
    return indexed_rows.append_column("links", links)


class _Shard:
    """An HNSW graph and its clusters (`clumps`): sets of nodes connected by high-similarity edges.

    A group of near-duplicates can exceed the beam width, so a match on one node counts as a match
    on its whole cluster.
    """

    def __init__(self, rows: pa.Table, row_offset: int, config: SearchConfig):
        self._search = config
        self._first = row_offset
        self._floor = config.threshold - _COSINE_TOLERANCE
        vectors = _normalize_vectors(rows).astype(np.float32)
        adjacency_lists = rows["links"].combine_chunks()
        links = adjacency_lists.flatten().to_numpy().reshape(-1, MAX_LINKS)
        levels = arrays.concat_ranges(
            0, adjacency_lists.value_lengths().to_numpy() // MAX_LINKS
        )
        self._graph = Graph(
            vectors, [links[levels == n] for n in range(levels.max(), -1, -1)]
        )
        self._clumps = np.arange(len(vectors))
        for neighbours in self._graph.layers[-1].T:
            cosines = np.einsum("ij,ij->i", vectors, vectors[neighbours])
            matched_nodes = np.flatnonzero(
                (cosines >= self._floor) & (neighbours != NO_NODE)
            )
            arrays.union_sets(self._clumps, matched_nodes, neighbours[matched_nodes])

    @property
    def clumps(self) -> np.ndarray:
        """Each node's cluster id: the index of the cluster's first member in the task's rows."""
        return self._first + self._clumps

    def query(self, other: "_Shard") -> tuple[np.ndarray, dict[str, float]]:
        """Search `other` for this shard's vectors; return matched cluster pairs and the last audit."""
        queries = self._graph.vectors
        sample_size = self._search.audit_queries
        # Nodes are in random order, so a slice is a random sample. Including vectors from `other`
        # gives the audit matches that are guaranteed to exist.
        probes = np.vstack(
            [
                queries[-sample_size:],
                other._graph.vectors[-2 * sample_size : -sample_size],
            ]
        )
        exact_hits = other._hits(probes, None)
        beam_width = self._search.first_beam
        while (
            recall := _compute_recall(exact_hits, other._hits(probes, beam_width))
        ) < self._search.min_recall:
            beam_width = (
                2 * beam_width if 2 * beam_width <= self._search.widest_beam else None
            )
        rows, cluster_ids = np.divmod(
            other._hits(queries, beam_width), len(other._clumps)
        )
        audit = {
            "beam": beam_width or len(other._clumps),
            "n_audited": len(exact_hits),
            "recall": recall,
        }
        return np.column_stack([self.clumps[rows], other._first + cluster_ids]), audit

    def _hits(self, queries: np.ndarray, beam_width: int | None) -> np.ndarray:
        """Return the matching (query, cluster) pairs, each encoded as one integer.

        Uses a brute-force scan if `beam_width` is None.
        """
        hits = []
        batches = (
            self._graph.search(queries, beam_width)
            if beam_width
            else self._scan(queries)
        )
        for rows, nodes, cosines in batches:
            row, rank = np.nonzero(cosines >= self._floor)
            hits.append(
                np.unique(
                    rows[row] * len(self._clumps) + self._clumps[nodes[row, rank]]
                )
            )
        return np.concatenate(hits)

    def _scan(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for rows in _split_into_blocks(np.arange(len(queries))):
            cosines = queries[rows] @ self._graph.vectors.T
            yield rows, np.broadcast_to(
                np.arange(cosines.shape[1]), cosines.shape
            ), cosines


def _compute_recall(exact_hits: np.ndarray, retrieved_hits: np.ndarray) -> float:
    return float(np.isin(exact_hits, retrieved_hits).mean()) if len(exact_hits) else 1.0


def _split_into_blocks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROWS_PER_BLOCK, len(rows), _ROWS_PER_BLOCK))


def _compare_shards(rows: pa.Table, config: SearchConfig) -> pa.Table:
    """Search within one shard or between two, then verify every candidate cluster pair."""
    rows = rows.sort_by([("shard", "ascending"), ("node", "ascending")])
    split_index = pc.sum(pc.equal(rows["shard"], rows["low"])).as_py()
    low_shard = _Shard(rows[:split_index], 0, config)
    shards = (
        [low_shard, _Shard(rows[split_index:], split_index, config)]
        if split_index < len(rows)
        else [low_shard]
    )
    candidate_pairs, audits = zip(
        *(shard.query(other) for shard, other in zip(shards, shards[::-1]))
    )

    cluster_ids = np.concatenate([shard.clumps for shard in shards])
    members = np.split(
        np.argsort(cluster_ids, kind="stable"), np.bincount(cluster_ids).cumsum()
    )
    vectors = _normalize_vectors(rows)
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for left, right in np.unique(np.sort(np.vstack(candidate_pairs), axis=1), axis=0):
        right_rows = members[right]
        for left_rows in (
            _split_into_blocks(members[left])
            if left != right or len(right_rows) > 1
            else ()
        ):
            linked = vectors[left_rows] @ vectors[right_rows].T >= config.threshold
            if left == right:
                linked &= left_rows[:, None] < right_rows
            n_links[left_rows] += linked @ copies[right_rows]
            n_links[right_rows] += copies[left_rows] @ linked
            row, column = np.nonzero(
                linked & (roots[left_rows, None] != roots[right_rows])
            )
            arrays.union_sets(roots, left_rows[row], right_rows[column])

    ids = rows["vec_id"].to_numpy()
    linked_nodes = pa.table(
        {"node": ids, "root": ids[roots], "n_links": n_links}
    ).filter(n_links > 0)
    return pa.concat_tables(
        [linked_nodes, pa.Table.from_pylist(audits)], promote_options="default"
    )
