"""Toxicity scoring with a weighted clause grammar.

`abuse_grammar` scores a clause from its word classes. Labelled documents are used to learn
additional insult words and stems in any language, and to calibrate weights into probabilities.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    log1p,
    lower,
    posexplode_outer,
    regexp_extract_all,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickloom.llm import abuse_grammar as grammar
from tickloom.llm.words import sanitize_text
from tickloom.workspace import materialize

CLAUSE_END, LINE_END = ".", "\n"

# Seed lexicon of English words and punctuation, available without training.
SEED_WORDS = {
    grammar.INSULT: (
        "asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron morons"
        " scum scumbag stupid"
    ),
    grammar.SLIGHT: (
        "clown coward disgusting dumb filthy fool freak garbage pathetic pig trash ugly useless"
        " worthless"
    ),
    grammar.BOOSTER: "absolute bloody complete damn fucking so total utter utterly",
    grammar.VIOLENCE: "beat burn choke hang hurt kill murder punch shoot stab strangle",
    grammar.INTENT: "deserve going gonna hope i'll shall should we'll will",
    grammar.TARGET: "you you'll you're your yourself yourselves",
    grammar.NEGATION: "ain't aren't didn't don't isn't never no nobody not wasn't won't wouldn't",
    grammar.REPORT: "accused alleged called claimed quoted reported said says shouted told wrote",
    grammar.QUOTE: '" “ ” „ « »',
    CLAUSE_END: ". ! ? ; but",
}
SEED_SYMBOLS = {
    word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
}

STEM_LENGTHS = range(3, 9)
# Minimum number of distinct characters that must follow a stem in toxic documents.
MIN_STEM_BRANCHES = 3
# Minimum ratio of an insult's odds of occurring in a toxic document to the odds across all words.
MIN_ODDS_RATIO = 15

_TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)*|[.!?;\n\"“”„«»]")
_SQL_WORD = r"[\p{L}\p{N}]++(?:'[\p{L}\p{N}]++)*+"
_HEAD = re.compile(f"[{grammar.INSULT}{grammar.SLIGHT}{grammar.VIOLENCE}]")
_CLAUSE = re.compile(r"[^.\n]+|\n")
_NEUTRAL_WORD_RUN = re.compile(f"{grammar.WORD}{{{grammar.CONTEXT_WINDOW},}}")
_MATCH_RESULT_TYPE = pa.struct(
    {
        "evidence": "double",
        "n_tokens": "int64",
        "n_clauses": "int64",
        "worst_clause": "string",
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of word classes, additional insult stems, and a logistic calibration.

    A stem matches any longer word that starts with it. The `coefficients` apply to the intercept,
    log(1 + evidence) and log(1 + evidence per 100 tokens).
    """

    symbols: Mapping[str, str] = field(default_factory=lambda: SEED_SYMBOLS)
    stems: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = (-4.0, 2.0, 1.0)

    def symbol(self, token: str) -> str:
        """Return the grammar symbol for a lower-cased word or a punctuation mark."""
        if token == LINE_END:
            return LINE_END
        return self.symbols.get(token) or (
            grammar.INSULT if token[:-1].startswith(self.stems) else grammar.WORD
        )

    def matches(self) -> Column:
        """Summarise the matching clauses in `text`: total weight, count and top-weighted clause."""

        @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
        def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_symbol = lru_cache(1 << 17)(self.symbol)
            get_weight = lru_cache(1 << 14)(grammar.build_grammar().weigh)
            for texts in batches:
                yield pa.array(
                    [
                        _match_text(text.as_py(), get_symbol, get_weight)
                        for text in texts
                    ],
                    _MATCH_RESULT_TYPE,
                )

        return match(sanitize_text())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model on the `text` of at most `max_examples` documents whose `toxic` label is 0 or 1.

    Documents are sampled by a hash of `doc_id`. An id with conflicting labels counts as toxic.
    Returns the untrained model unless both classes are present.
    """
    sampled_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = materialize(examples.dropDuplicates(["doc_id"]))
    if not examples.agg(F.max("toxic") > F.min("toxic")).first()[0]:
        return ToxicityModel()
    insults, stems = _learn_insults(examples)
    new_insults = [
        word for word in insults if SEED_SYMBOLS.get(word) in (None, grammar.SLIGHT)
    ]
    model = ToxicityModel(
        SEED_SYMBOLS | dict.fromkeys(new_insults, grammar.INSULT), tuple(stems)
    )
    train_data = np.column_stack(
        examples.select(*_features(model.matches()), "toxic").toArrow().columns
    )
    return replace(
        model,
        coefficients=_calibrate(
            train_data[:, :-1], train_data[:, -1], model.coefficients
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add `score`, `evidence`, `n_clauses` and `worst_clause`, replacing columns of those names.

    `evidence` sums the weights of the `n_clauses` matching clauses in the whole text, and `score`
    is the probability of a toxic label given that evidence and the text length. `worst_clause` is
    the top-weighted clause; ties go to the last in alphabetical order. Rows are scored
    independently. A null or empty text is scored like any other without a match: zero evidence, a
    null clause and the lowest score.
    """
    matches = model.matches()
    logit = sum(
        coef * feature for coef, feature in zip(model.coefficients, _features(matches))
    )
    details = {
        name: matches[name] for name in ("evidence", "n_clauses", "worst_clause")
    }
    return docs.withColumns({"score": 1 / (1 + exp(-logit)), **details})


def _features(matches: Column) -> list[Column]:
    evidence = matches["evidence"]
    return [
        lit(1.0),
        log1p(evidence),
        log1p(100 * evidence / (matches["n_tokens"] + 1)),
    ]


def _match_text(
    text: str, get_symbol: Callable[[str], str], get_weight: Callable[[str], float]
) -> tuple:
    tokens = _TOKEN.findall(text.lower().replace("’", "'"))
    symbols = "".join(map(get_symbol, tokens))
    clauses = (
        list(_score_clauses(tokens, symbols, get_weight))
        if _HEAD.search(symbols)
        else []
    )
    evidence = math.fsum(weight for weight, _ in clauses)
    return evidence, len(tokens), len(clauses), max(clauses)[1] if clauses else None


def _score_clauses(
    tokens: list[str], symbols: str, get_weight: Callable[[str], float]
) -> Iterator[tuple[float, str]]:
    """Yield the weight and text of each matching clause. Quote state resets at each line end."""
    in_quote = False
    for clause in _CLAUSE.finditer(symbols):
        # Neutral words beyond the context window change no state; drop them for more cache hits.
        pattern = grammar.QUOTE * in_quote + _NEUTRAL_WORD_RUN.sub(
            grammar.WORD * grammar.CONTEXT_WINDOW, clause[0]
        )
        if _HEAD.search(pattern) and (weight := get_weight(pattern)):
            yield weight, " ".join(tokens[clause.start() : clause.end()])
        in_quote = clause[0] != LINE_END and pattern.count(grammar.QUOTE) % 2 == 1


def _count_word_usage(examples: DataFrame) -> DataFrame:
    """Compute `clean_uses`, `toxic_uses`, and the min and max toxic document id for each word.

    `toxic_uses` is the effective number of distinct contexts, so ordinary words in a heavily
    duplicated toxic text count about once.
    """
    text = F.replace(lower(sanitize_text()), lit("’"), lit("'"))
    words = regexp_extract_all(text, lit(_SQL_WORD), 0)
    context_hash = xxhash64(F.slice("words", greatest(col("pos") - 1, lit(1)), 5))
    is_toxic = col("toxic")
    toxic_count = when(col("toxic"), col("n").cast("double"))
    return (
        examples.select(
            "toxic", when(is_toxic, col("doc_id")).alias("doc"), words.alias("words")
        )
        .select("*", posexplode_outer("words").alias("pos", "term"))
        .where(col("term").isNotNull())
        .groupBy("term", "toxic", when(is_toxic, context_hash))
        .agg(
            count("*").alias("n"),
            F.min("doc").alias("first"),
            F.max("doc").alias("last"),
        )
        .groupBy("term")
        .agg(
            zeroifnull(F.sum(when(~is_toxic, col("n")))).alias("clean_uses"),
            zeroifnull(F.sum(toxic_count) ** 2 / F.sum(toxic_count**2)).alias(
                "toxic_uses"
            ),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )


def _learn_insults(examples: DataFrame) -> tuple[list[str], list[str]]:
    """Return the words and stems that are significantly overrepresented in toxic documents."""
    word_usage = materialize(_count_word_usage(examples))
    toxic_uses = col("toxic_uses")
    clean_uses = col("clean_uses")
    total_toxic, total_clean, n_tests = word_usage.agg(
        F.sum(toxic_uses), F.sum(clean_uses), count_if(toxic_uses > 0)
    ).first()
    if not (total_toxic and total_clean):
        return [], []
    doc_id_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    stem_usage = (
        word_usage.withColumn("size", explode(lit(list(STEM_LENGTHS))))
        .where(length("term") > col("size"))
        .groupBy(left("term", "size").alias("stem"), left("term", col("size") + 1))
        .agg(
            F.sum(clean_uses).alias("clean_uses"),
            F.sum(toxic_uses).alias("toxic_uses"),
            *doc_id_bounds,
        )
        .groupBy(col("stem").alias("term"))
        .agg(
            F.sum(clean_uses).alias("clean_uses"),
            # Exclude the most frequent branch so a stem gets no credit for a longer stem's signal.
            (F.sum(toxic_uses) - F.max(toxic_uses)).alias("toxic_uses"),
            *doc_id_bounds,
            (count_if(toxic_uses > 0) >= MIN_STEM_BRANCHES).alias("is_stem"),
        )
        .where("is_stem")
    )
    expected_rate = (toxic_uses + clean_uses) / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        zeroifnull(uses * log(try_divide(uses, expected_rate * total)))
        for uses, total in ((toxic_uses, total_toxic), (clean_uses, total_clean))
    )
    # Safe to collect: the number of examples is capped, which bounds the learned terms.
    learned_terms = (
        word_usage.withColumn("is_stem", lit(False))
        .unionByName(stem_usage)
        .where(col("first") != col("last"))
        .where(toxic_uses / total_toxic >= MIN_ODDS_RATIO * clean_uses / total_clean)
        .where(log_likelihood_ratio >= math.log(n_tests))
        .select("term", "is_stem")
        .collect()
    )
    return (
        sorted(term for term, is_stem in learned_terms if not is_stem),
        sorted(term for term, is_stem in learned_terms if is_stem),
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: tuple
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps, L2-regularised towards `prior`."""
    penalty, weights = 0.3, np.zeros(len(prior))
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + penalty * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
    # More evidence must never lower a score.
    weights[1:] = np.maximum(weights[1:], 0)
    return tuple(weights.round(6).tolist())
