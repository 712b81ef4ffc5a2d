"""Tests for benchmark contamination detection and its underlying algorithms, on synthetic data."""

import re
from collections import Counter
from difflib import SequenceMatcher
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import collect_column, make_df
from tests.llm.corpus import (
    collect_by_key,
    make_documents,
    mutate_text,
    make_documents_with_ids,
    generate_text,
)
from tickloom.llm import latent, queries
from tickloom.llm.decontamination import (
    LeakCriteria,
    longest_common_run,
    weighted_lcs,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_weighted_lcs_matches_recursive_reference():
    @cache
    def reference_lcs(left, right):
        if not (left and right):
            return 0
        match_weight = (
            left[0] + reference_lcs(left[1:], right[1:]) if left[0] == right[0] else 0
        )
        return max(
            match_weight, reference_lcs(left[1:], right), reference_lcs(left, right[1:])
        )

    left, right = np.split(
        np.random.default_rng(7).integers(1, 6, (50, 20)), [8], axis=1
    )
    expected = [
        reference_lcs(tuple(left_row), tuple(right_row))
        for left_row, right_row in zip(left, right)
    ]
    assert list(weighted_lcs(left, left, right)) == expected


def test_longest_common_run_matches_difflib_ignoring_padding():
    left, right = np.split(
        np.random.default_rng(7).integers(0, 4, (50, 30)), [10], axis=1
    )
    matchers = (
        SequenceMatcher(None, *pair) for pair in zip(np.where(left, left, -1), right)
    )
    assert list(longest_common_run(left, right)) == [
        matcher.find_longest_match().size for matcher in matchers
    ]


def test_randomised_basis_approximates_exact_svd(spark):
    rng = Random(8)
    texts, items = (
        [generate_text(rng, n_words) for _ in range(n)]
        for n_words, n in ((70, 90), (20, 30))
    )
    docs = make_documents(spark, texts).repartition(3)
    item_passages = latent.Passages.of(pa.array(items))
    idf, n_passages = latent.compute_idf(docs)
    tfidf = latent.TfIdf.over_terms_of(item_passages, idf)

    def build_dense_matrix(passages):
        matrix = np.zeros((len(passages.starts), tfidf.n_columns + 1))
        for row, terms in zip(matrix, passages.terms()):
            weights = {
                term: count**0.5 * idf[term] for term, count in Counter(terms).items()
            }
            row[tfidf.column_of_term[list(weights)]] = list(weights.values())
            row /= np.linalg.norm(list(weights.values()))
        return matrix[:, :-1] / np.sqrt(len(matrix))

    stacked = np.vstack(
        [
            build_dense_matrix(latent.Passages.of(pa.array(texts), 32)),
            build_dense_matrix(item_passages),
        ]
    )
    basis = latent.compute_latent_basis(
        docs, n_passages, tfidf.vectors(item_passages), tfidf, rank=12, passes=4
    )
    assert n_passages == 3 * len(texts)
    np.testing.assert_allclose(basis.T @ basis, np.eye(12), atol=1e-4)
    assert ((stacked @ basis) ** 2).sum() > 0.97 * (
        np.linalg.svdvals(stacked)[:12] ** 2
    ).sum()


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    rng = Random(9)
    item = generate_text(rng, 24)
    question = generate_text(rng, 30)
    long_item = generate_text(rng, 400)
    words = question.split()
    paraphrase = " ".join(
        "other" if index % 5 < 2 else word for index, word in enumerate(words)
    )
    cases = {
        "verbatim": (item, 1),
        "restyled": (item.upper().replace(" ", ",\n"), 1),
        "lightly edited": (mutate_text(rng, item, 3), 1),
        "reworded, with the answer": (f"{paraphrase} so it is forty two", 2),
        "part of a long item": (" ".join(long_item.split()[150:210]), 3),
        "thirteen words in a row": (" ".join(long_item.split()[300:313]), 3),
        "twelve words in a row": (" ".join(long_item.split()[300:312]), None),
        "reworded, without the answer": (f"{paraphrase} so it is forty three", None),
        "the answer alone": ("forty two", None),
        "the same words backwards": (" ".join(item.split()[::-1]), None),
        "a short quotation": (" ".join(item.split()[:7]), None),
        "an item that is too short": ("ka lo mi", None),
    }
    texts = [
        f"{generate_text(rng, 90)} {text} {generate_text(rng, 90)}"
        for text, _ in cases.values()
    ]
    items = [
        (1, item, None),
        (2, question, "Forty-two"),
        (3, long_item, ""),
        (4, "ka lo mi", None),
    ]
    benchmark_df = make_df(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    result_df = find_contamination(
        make_documents(spark, texts), benchmark_df, block_chars=300
    )
    assert dict(zip(cases, collect_column(result_df, "item_id", "doc_id"))) == {
        name: item_id for name, (_, item_id) in cases.items()
    }


def test_retrieval_matches_exhaustive_search(spark):
    rng = Random(10)
    items = [generate_text(rng, rng.randint(10, 70)) for _ in range(60)]
    leaks = [
        mutate_text(rng, item, rng.randint(0, len(item.split()) // 3)) for item in items
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(60))} {leak} {generate_text(rng, 20)}"
        for leak in leaks
    ]
    docs = make_documents(spark, texts)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    retrieved, exhaustive = (
        collect_column(
            find_contamination(docs, benchmark_df, criteria), "item_id", "doc_id"
        )
        for criteria in (LeakCriteria(rank=48), LeakCriteria(min_cosine=-np.inf))
    )
    assert retrieved == exhaustive and exhaustive.count(None) < 10


def test_handles_edge_case_rows(spark):
    rng = Random(11)
    item = f"{generate_text(rng, 20)} Answer: seven"
    long_text = f"{generate_text(rng, 100_000)} {item}"
    docs = make_documents_with_ids(
        spark, [(1, None), (2, ""), (3, long_text), (4, item), (4, item), (None, item)]
    )
    items = [(8, item), (7, item), (7, item), (None, item), (5, None), (6, "")]
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    results = collect_by_key(find_contamination(docs, benchmark_df))
    assert results[3][1:] == results[4][1:] == (True, 2, 7, 1, True)
    assert (
        results[1][1:]
        == results[2][1:]
        == results[None][1:]
        == (False, 0, None, 0, False)
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (clean_df.columns, collect_column(clean_df, "doc_id")) == (
        docs.columns,
        [None, 1, 2],
    )


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "ka lo")]), (["ka lo"], [])])
def test_empty_tables(spark, texts, items):
    result_df = find_contamination(
        make_documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_column(result_df, "contaminated") == [False] * len(texts)


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    def load_normalized_texts(table):
        rows = queries.read_table(spark, sample_dir, table).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = load_normalized_texts("benchmark").values()
    expected_ids = [
        doc_id
        for doc_id, text in load_normalized_texts("documents").items()
        if any(item in text for item in items)
    ]
    contaminated_df = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert collect_column(contaminated_df, "doc_id") == sorted(expected_ids) != []
