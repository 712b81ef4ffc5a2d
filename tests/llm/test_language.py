"""Tests for language identification: Viterbi decoding, spans, scripts and held-out accuracy."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.builders import collect_column, make_df, collect_tuples
from tests.llm.corpus import (
    collect_by_key,
    make_documents,
    generate_words,
    make_documents_with_ids,
)
from tickloom.llm import arrays, queries
from tickloom.llm.language import fit_languages, identify_languages, viterbi

# Syllables for four synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu",
    "bb": "sch ter ung öst",
    "cc": "да ни ко ру",
    "dd": "山 川 の です",
}
TRAINING_SCHEMA = "doc_id bigint, text string, lang string"


def generate_language_text(language, n_words, seed=0):
    return " ".join(generate_words(Random(seed), n_words, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, 50, seed), lang)
        for lang in SYLLABLES
        for seed in range(9)
    ]
    return fit_languages(
        make_df(spark, TRAINING_SCHEMA, [*rows, (1, None, "aa"), (None, "zzz", None)])
    )


@pytest.mark.parametrize("penalty", [0, 2, 50])
def test_viterbi_finds_optimal_path_for_each_text(penalty):
    offsets = arrays.counts_to_offsets([3, 0, 7, 1, 7, 5, 0])
    scores = (
        np.random.default_rng(6).integers(-4, 1, (offsets[-1], 3)).astype(np.float32)
    )
    paths = viterbi(scores, offsets, penalty)

    def score_path(start, path):
        n_switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            sum(scores[start + index, lang] for index, lang in enumerate(path))
            - penalty * n_switches
        )

    for start, end in pairwise(offsets):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=end - start)
        )
        assert score_path(start, paths[start:end]) == best_score


def test_span_offsets_index_original_text(spark, model):
    segments = {
        "bb": generate_language_text("bb", 12).upper(),
        "aa": generate_language_text("aa", 60),
        "cc": "да",
        "dd": "山の川です",
    }
    text = "«" + "» 😀 12, ".join(segments.values()) + "!"
    result = (
        identify_languages(make_documents(spark, ["öst", text]), model)
        .filter("doc_id = 1")
        .first()
    )
    assert [(span.lang, text[span.start : span.end]) for span in result.spans] == list(
        segments.items()
    )
    letter_counts = {
        language: len(segment.replace(" ", ""))
        for language, segment in segments.items()
    }
    assert result.lang_pred == "aa"
    assert result.score == pytest.approx(
        letter_counts["aa"] / sum(letter_counts.values())
    )


def test_switch_penalty_suppresses_single_word_span(spark, model):
    docs = make_documents(
        spark,
        [
            f"{generate_language_text('aa', 9)} schterung {generate_language_text('aa', 9)}"
        ],
    )
    assert len(identify_languages(docs, model).first().spans) == 1
    assert len(identify_languages(docs, model, switch_penalty=1).first().spans) == 3


def test_handles_edge_case_rows(spark, model, tiny_batches):
    long_text = (
        f"{generate_language_text('aa', 5000)} {generate_language_text('bb', 25_000)}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ❤️"),
        (4, "αβγ"),
        (5, long_text),
        (None, "ру"),
        (None, "ру"),
    ]
    result_df = identify_languages(make_documents_with_ids(spark, rows), model)
    assert (
        " ".join(collect_column(result_df, "lang_pred", "doc_id"))
        == "cc cc und und und aa bb"
    )
    assert [
        row.score
        for doc_id, row in collect_by_key(result_df).items()
        if doc_id in (1, 2, 3, 4)
    ] == [0] * 4
    assert identify_languages(make_documents(spark, []), model).isEmpty()


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = fit_languages(make_df(spark, TRAINING_SCHEMA, []))
    result_df = identify_languages(make_documents(spark, ["ka"]), empty_model)
    assert collect_tuples(result_df, "lang_pred", "score", "spans") == [("und", 0, [])]


def test_held_out_accuracy(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        np.mean(
            [
                label == prediction
                for label, prediction in collect_tuples(
                    held_out_df, "lang", "lang_pred"
                )
            ]
        )
        > 0.98
    )
