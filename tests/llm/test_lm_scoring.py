"""Test cross-entropy difference scoring against plain Python reference n-gram models."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.builders import collect_column, make_df, collect_tuples
from tests.llm.corpus import (
    make_documents,
    generate_words,
    make_documents_with_ids,
    generate_text,
)
from tickloom.llm import queries
from tickloom.llm.lm_scoring import cross_entropy_difference


def ids(spark, values):
    return make_df(spark, "doc_id bigint", [(value,) for value in values])


def get_token_ngrams(text, order):
    """Return each token's (context, token) pairs, from the empty context to the longest."""
    tokens = (
        ["<s>"] * (order - 1)
        + re.findall(r"\w+|[^\w\s]+", (text or "").lower())
        + ["</s>"]
    )
    positions = range(order - 1, len(tokens))
    return [
        [(tuple(tokens[i - n : i]), tokens[i]) for n in range(order)] for i in positions
    ]


def reference_cross_entropy(text, train_texts, scale, order, prior, vocab_size):
    ngram_counts = Counter(
        ngram
        for doc in train_texts
        for ngrams in get_token_ngrams(doc, order)
        for ngram in ngrams
    )
    context_counts = Counter(context for context, _ in ngram_counts.elements())
    token_losses = []
    for ngrams in get_token_ngrams(text, order):
        prob = 1 / vocab_size
        for ngram, weight in zip(ngrams, [vocab_size, *[prior] * order]):
            prob = (scale * ngram_counts[ngram] + weight * prob) / (
                scale * context_counts[ngram[0]] + weight
            )
        token_losses.append(-math.log2(prob))
    return np.mean(token_losses)


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 1 << 20), (2, 900), (3, 400)])
def test_losses_match_leave_one_out_reference(spark, scattered, order, block_bytes):
    rng = Random(16)
    texts = [
        None,
        "",
        "Ka, lo... KA!",
        "ka " * 200,
        *(generate_text(rng, 25) for _ in range(16)),
    ]
    rows = [(None, "lo mi"), *enumerate(texts), (19, texts[19])]
    target_ids = [1, 2, 2, 5, 8, 11, 19, 99]
    target_df = ids(spark, [*target_ids, None])
    scored = cross_entropy_difference(
        make_documents_with_ids(spark, rows), target_df, order, 3, block_bytes
    )

    token_counts = [len(get_token_ngrams(text, 1)) for _, text in rows]
    scale = sum(
        count for (doc_id, _), count in zip(rows, token_counts) if doc_id in target_ids
    ) / sum(token_counts)
    vocab_size = len(
        {ngrams[0] for _, text in rows for ngrams in get_token_ngrams(text, 1)}
    )
    for i, actual in enumerate(collect_tuples(scored, *scored.columns)):
        (doc_id, text), other_rows = rows[i], rows[:i] + rows[i + 1 :]
        target_loss = reference_cross_entropy(
            text, [t for d, t in other_rows if d in target_ids], 1, order, 3, vocab_size
        )
        corpus_loss = reference_cross_entropy(
            text, [t for _, t in other_rows], scale, order, 3, vocab_size
        )
        assert actual == pytest.approx(
            (
                doc_id,
                token_counts[i],
                target_loss,
                corpus_loss,
                target_loss - corpus_loss,
            )
        )
    assert scored.count() == len(rows)


def test_long_texts_are_scored_without_truncation(spark):
    rng = Random(17)
    in_domain = generate_words(rng, 100_000)
    out_of_domain = generate_words(rng, 100_000, "z y")
    doc_words = [
        in_domain[:500] + out_of_domain[20_000:],
        out_of_domain[:500] + in_domain[20_000:],
        in_domain[:20_000],
        out_of_domain,
    ]
    scored = cross_entropy_difference(
        make_documents(spark, [*map(" ".join, doc_words)]), ids(spark, [2])
    )
    scores = collect_column(scored, "score", "doc_id")
    assert scores[0] > 0 > scores[1]


@pytest.mark.parametrize(("texts", "target"), [([], [1]), (["ka lo", "ka"], [])])
def test_empty_tables(spark, texts, target):
    scored = cross_entropy_difference(make_documents(spark, texts), ids(spark, target))
    assert collect_column(scored, "score") == [0] * len(texts)


def test_low_quality_sample_documents_score_higher(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    labelled = queries.quality_likeness(spark, sample_dir).join(labels, "doc_id")
    quality, scores = np.array(collect_tuples(labelled, "quality", "score")).T
    assert (scores[quality == 0, None] > scores[quality == 1]).mean() > 0.9
