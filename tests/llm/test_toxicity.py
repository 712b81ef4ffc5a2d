"""Test the abuse grammar and toxicity model training. The abusive sentences are synthetic."""

from random import Random

import pytest
from pytest import approx

from tests.builders import collect_column, make_df, collect_tuples
from tests.llm.corpus import (
    collect_by_key,
    make_documents,
    generate_words,
    make_documents_with_ids,
    generate_text,
)
from tickloom.llm import abuse_grammar, queries
from tickloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

EXPECTED_EVIDENCE = {
    "What a lovely day.": 0,
    "Some idiot left it open.": 0.5,
    "You are an idiot.": 2,
    "Idiot, that is what you are.": 2,
    "You utter idiot!": 3,
    "You stupid moron.": 4,
    "Take out the trash.": 0.125,
    "You are not an idiot.": 0.2,
    "You’re not tall, but you’re an idiot.": 2,
    "They said you are an idiot.": 0.3,
    'The note read "Go home. You idiot." and was unsigned.': 0.3,
    'An open " quotation\nYou idiot.': 2,
    "You may leave. Idiot.": 0.5,
    "You have seen all of it so far, idiot.": 0.5,
    "I will kill you.": 4,
    "I will kill the process.": 0,
    "I will never hurt you.": 0.4,
    "The sun can burn your skin.": 0.5,
}


def test_clause_weights_depend_on_target_negation_and_reported_speech(
    spark, tiny_batches
):
    scored = score_toxicity(make_documents(spark, list(EXPECTED_EVIDENCE)))
    assert dict(collect_tuples(scored, "text", "evidence")) == approx(EXPECTED_EVIDENCE)


def test_composition_multiplies_weights_along_paths_and_sums_across_paths():
    def single_insult_transitions(seen, symbol):
        return [] if seen and symbol == "i" else [(symbol, 1.0, seen or symbol == "i")]

    word_or_insult = abuse_grammar.Transducer.of(
        0, lambda state, symbol: [("w", 2.0, 0), ("i", 3.0, 0)]
    )
    single_insult = abuse_grammar.Transducer.of(False, single_insult_transitions, float)
    assert word_or_insult.compose(single_insult).weigh("www") == 3 * (3 * 2 * 2)


def test_edge_case_rows_have_valid_scores(spark):
    long_text = "word " * 300_000 + "you moron"
    rows = [
        (1, None),
        (2, ""),
        (3, "fine"),
        (4, long_text),
        *[(None, "idiot. moron")] * 2,
    ]
    scored = score_toxicity(make_documents_with_ids(spark, rows))
    rows_by_id = collect_by_key(scored)
    assert scored.count() == len(rows)
    assert (
        0
        < rows_by_id[1].score
        == rows_by_id[2].score
        == rows_by_id[3].score
        < rows_by_id[4].score
        < 1
    )
    assert (rows_by_id[1].worst_clause, rows_by_id[None].worst_clause) == (
        None,
        "moron",
    )
    assert score_toxicity(make_documents(spark, [])).isEmpty()


def test_learns_new_insults_without_overfitting_to_duplicate_texts(spark):
    rng = Random(5)

    def generate_toxic_text():
        insults = [
            rng.choice(["blarg", f"zorf{rng.choice('abcdef')}"]) for _ in range(5)
        ]
        return " ".join(rng.sample(generate_words(rng, 60) + insults, 65))

    duplicate_text = f"{generate_toxic_text()} harmless {generate_text(rng, 5)}"
    texts = (
        [generate_toxic_text() for _ in range(20)]
        + [duplicate_text] * 30
        + [generate_text(rng, 65) for _ in range(200)]
    )
    labels = [(doc_id, int(doc_id < 50)) for doc_id in range(250)] + [
        (0, 1),
        (60, None),
        (None, 1),
    ]
    model = fit_toxicity(
        make_documents(spark, texts), make_df(spark, "doc_id bigint, toxic int", labels)
    )
    unseen_texts = [
        f"{generate_text(rng, 30)} {w} ka {w} lo {w}"
        for w in ("blarg", "zorfz", "harmless")
    ]
    scores = collect_column(
        score_toxicity(make_documents(spark, unseen_texts), model), "score", "doc_id"
    )
    assert [score > 0.5 for score in scores] == [True, True, False]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    labels = make_df(spark, "doc_id bigint, toxic int", labels)
    assert fit_toxicity(make_documents(spark, ["a", "b"]), labels) == ToxicityModel()


def test_held_out_f1_score(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labels = queries.read_table(spark, sample_dir, "labels")
    pairs = collect_tuples(scores.join(labels, "doc_id"), "toxic", "predicted")
    true_positives = pairs.count((1, 1))
    misclassified = pairs.count((0, 1)) + pairs.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + misclassified) > 0.9
