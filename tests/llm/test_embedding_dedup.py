"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tests.builders import INF, NAN, make_df, collect_tuples
from tests.llm.corpus import add_conflicting_columns, reference_connected_components
from tickloom.llm.embedding_dedup import SearchConfig, embedding_duplicates
from tickloom.llm.hnsw import Graph

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors():
    """Generate shuffled vectors that cover several similarity patterns.

    Includes isolated vectors, a cluster larger than any beam width, pairs near the similarity
    threshold, exact duplicates and a long chain of neighbours along an arc.
    """
    rng = np.random.default_rng(12)
    base_vectors = rng.normal(size=(500, 24))
    angles = np.arange(12) * 0.25
    dense_cluster = base_vectors[0] + rng.normal(size=(300, 24)) * 0.1
    near_threshold = base_vectors[:200] + rng.normal(size=(200, 24)) * 0.35
    arc = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 22)))
    return rng.permutation(
        np.vstack(
            [base_vectors, dense_cluster, near_threshold, base_vectors[[1] * 40], arc]
        )
    )


def test_hnsw_finds_nearest_neighbours():
    vectors, queries = np.split(
        normalize_vectors(np.random.default_rng(13).normal(size=(2200, 16))), [2000]
    )
    graph = Graph.build(vectors.astype(np.float32))
    assert [len(layer) for layer in graph.layers] == [7, 125, 2000]
    ((_, approx_neighbours, _),) = graph.search(queries.astype(np.float32), beam=32)
    exact_neighbours = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact_neighbours, approx_neighbours)
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "search",
    [
        SearchConfig(0.93),
        SearchConfig(
            0.93, shard_size=300, first_beam=1, min_recall=1, audit_queries=1000
        ),
        SearchConfig(0.93, shard_size=500, first_beam=1, widest_beam=1, min_recall=1),
    ],
    ids=["one shard", "widened beams", "exact scan"],
)
def test_edge_counts_and_components_match_brute_force(spark, scattered, search):
    vectors = generate_vectors()
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = reference_connected_components(range(len(vectors)), np.argwhere(adjacency))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))

    result_df, audits_df = embedding_duplicates(
        add_conflicting_columns(make_df(spark, SCHEMA, rows)), search
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert collect_tuples(result_df, *result_df.columns) == expected
    recalls, beam_widths = zip(*collect_tuples(audits_df, "recall", "beam"))
    assert min(recalls) >= search.min_recall and max(beam_widths) > 1


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(12, [1.0, 1.0], None), (13, [1.0, 1.0], None), (14, [1.0, 1.0, 0.0], 1)]
    rows += [
        (20, [1e300, 1e300], 1),
        (21, [1e-300, 1e-300], 1),
        (22, [1.0, 1.0], 1),
    ] * 2
    result_df = embedding_duplicates(
        make_df(spark, SCHEMA, [*rows, (None, [1.0, 1.0], 1)])
    ).vectors
    assert collect_tuples(result_df, *result_df.columns) == [
        (None, 0, None, None),
        *((vec_id, 0, vec_id, True) for vec_id in range(15)),
        *((vec_id, 2, 20, vec_id == 20) for vec_id in (20, 21, 22)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(make_df(spark, SCHEMA, [])).vectors.isEmpty()
