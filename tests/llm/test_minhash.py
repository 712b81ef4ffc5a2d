"""Test near-duplicate detection against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.builders import collect_column, make_df, collect_tuples
from tests.llm.corpus import (
    make_documents,
    mutate_text,
    reference_connected_components,
    make_documents_with_ids,
    generate_text,
)
from tickloom.llm.crowds import within_reach
from tickloom.llm.minhash import MinHash, drop_near_duplicates, near_duplicates


def get_shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_duplicates(texts, scheme):
    shingle_sets = [get_shingles(text, scheme.shingle_words) for text in texts]
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left
        and Fraction(len(left & right), len(left | right))
        >= Fraction(str(scheme.threshold))
    )
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def generate_corpus():
    rng = Random(3)
    texts = [None, "", " \n", "", "One", "oNE ", "one two", "É", "é", "a\xa0b", "a b"]
    texts += ["x " * 50, "x x x"]
    base_text = generate_text(rng, 120)
    chain_text = generate_text(rng, 100)
    long_text = generate_text(rng, 60_000)
    texts += [mutate_text(rng, base_text, rng.randrange(7)) for _ in range(90)]
    for _ in range(12):
        texts.append(chain_text := mutate_text(rng, chain_text, 1))
    texts += [
        long_text,
        mutate_text(rng, long_text, 300),
        long_text[: len(long_text) // 2] + generate_text(rng, 30_000),
    ]
    texts += [generate_text(rng, 30) for _ in range(20)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("scheme", "block_shingles"),
    [(MinHash(), 1_000_000), (MinHash(3, 0.85, bits=1), 9000)],
)
def test_duplicate_groups_match_brute_force(spark, scattered, scheme, block_shingles):
    texts = generate_corpus()
    groups = near_duplicates(make_documents(spark, texts), scheme, block_shingles)
    assert collect_tuples(groups, *groups.columns) == brute_force_near_duplicates(
        texts, scheme
    )


def test_finds_rare_duplicates_among_documents_sharing_a_template(spark, scattered):
    rng = Random(4)
    template = generate_text(rng, 104)
    texts = [
        f"{template} {generate_text(rng, size)}"
        for size in [20] * 120 + [11, 14, 14, 15]
    ]
    groups = near_duplicates(make_documents(spark, texts), block_shingles=9000)
    expected = brute_force_near_duplicates(texts, MinHash())
    assert [root for *_, root, _ in expected[-4:]] == [120, 120, 120, 123]
    assert collect_tuples(groups, *groups.columns) == expected


def test_prunes_candidates_that_cannot_match_another_component(spark):
    template = range(100)
    suffixes = [
        range(100, 111),
        range(200, 214),
        range(300, 315),
        range(400, 450),
        range(400, 451),
    ]
    components = [0, 1, 2, 3, 3]
    shingle_sets = dict(enumerate([*template, *suffix] for suffix in suffixes))
    member_rows = [
        (0, doc_id, len(shingles)) for doc_id, shingles in shingle_sets.items()
    ]
    shingle_rows = [
        (doc_id, components[doc_id], shingle)
        for doc_id, shingles in shingle_sets.items()
        for shingle in shingles
    ]
    candidates = within_reach(
        make_df(spark, "leader bigint, doc_id bigint, n_shingles bigint", member_rows),
        make_df(
            spark, "doc_id bigint, component_id bigint, shingle bigint", shingle_rows
        ),
        Fraction(4, 5),
    )
    assert collect_column(candidates, "doc_id") == [0, 1]


def test_similarity_threshold_is_exact_and_inclusive(spark):
    lengths = {"a": 100, "b": 100, "A": 85, "B": 84}
    texts = [
        " ".join(f"{letter}{n}" for n in range(size + 2))
        for letter, size in lengths.items()
    ]
    groups = near_duplicates(make_documents(spark, texts), MinHash(3, 0.85))
    assert collect_column(groups, "component_id", "doc_id") == [0, 1, 0, 3]


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("n_shared", [0, 200, 270, 300])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits, n_shared):
    scheme = MinHash(1, n_hashes=4096, bits=bits)
    texts = [
        " ".join(map(str, range(start, start + 300))) for start in (0, 300 - n_shared)
    ]
    signatures = scheme.signatures(scheme.minima(*scheme.shingle_sets(pa.array(texts))))
    assert signatures[0].nbytes == 4096 * bits / 8
    estimate = scheme.estimate(signatures[0], signatures[1:])[0]
    assert estimate == pytest.approx(n_shared / (600 - n_shared), abs=0.05)


def test_drops_duplicate_rows_and_null_ids(spark):
    docs = make_documents_with_ids(
        spark, [(2, "same words"), (2, "same words"), (None, "same words"), (1, None)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_tuples(deduplicated, "doc_id", "kept") == [
        (1, "unrelated"),
        (2, "unrelated"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"n_hashes": 100}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
