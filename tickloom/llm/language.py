"""Language identification with span detection for mixed-language text.

Each word's candidate languages are those that use its script. Candidates are scored with a naive
Bayes model over character n-grams. Viterbi decoding then assigns a language to every word, with a
penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tickloom.llm import arrays
from tickloom.llm.words import (
    Words,
    tokenize_unicode_words,
    slice_by_bytes,
    split_batches_by_bytes,
    sanitize_text,
)

UNDETERMINED = "und"
# These two limits cap the model size at 128 MB, since every task holds a copy.
MAX_LANGUAGES = 256
N_FEATURES = 1 << 17
NGRAM_ORDER = 4
SMOOTHING = 0.1
# A language uses a script if at least this fraction of its words is written in it.
MIN_SCRIPT_SHARE = 0.02
# Cap on one word's penalty for a candidate language, so a single name cannot force a switch.
MAX_WORD_EVIDENCE = 5.0
EXCLUDED_LANGUAGE_SCORE = -1000.0
# Size limit of a decoding batch, measured as bytes of text times number of languages.
MAX_CELLS_PER_BATCH = 1 << 23

# Unicode ranges keyed by first code point. Each range ends where the next one starts.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0780: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD800: "other",
    0x20000: "Han",
}
_RANGE_STARTS = np.array(list(SCRIPT_RANGES))
_SCRIPTS, _RANGE_SCRIPTS = np.unique(list(SCRIPT_RANGES.values()), return_inverse=True)

_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " spans: array<struct<start: long, end: long, lang: string>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Feature log-probabilities and script usage flags, each with one column per language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's language scores (best is 0) and a mask of words with any candidate."""
        codes, unique_indices = arrays.factorize(words.hashes())
        features, offsets, scripts = _describe(words, unique_indices)
        char_scores = sum(
            self.log_probabilities.take(ngrams, axis=0) for ngrams in features
        )
        candidates = self.uses_script[scripts]
        has_candidate = candidates.any(axis=1)
        scores = np.where(
            candidates, arrays.segment_sums(char_scores, offsets) / NGRAM_ORDER, -np.inf
        )
        scores[~has_candidate] = 0
        scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE
        )
        scores[has_candidate[:, None] & ~candidates] = EXCLUDED_LANGUAGE_SCORE
        return scores.take(codes, axis=0), has_candidate[codes]


def fit_languages(
    examples: DataFrame, documents_per_language: int = 5000
) -> LanguageModel:
    """Train a model on `text` and `lang`, using about `documents_per_language` rows per language.

    Rows are sampled by a hash of `doc_id` and `text`. Rows with a null `lang` are ignored.
    """
    examples = examples.filter(col("lang").isNotNull())
    doc_counts = dict(examples.groupBy("lang").count().head(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    languages = sorted(doc_counts)
    counts = np.zeros((N_FEATURES + len(_SCRIPTS), len(languages)))
    if languages:
        lang_index = array_position(lit(languages), col("lang")) - 1
        n_docs = lit([doc_counts[language] for language in languages])[lang_index]
        totals = (
            examples.filter(
                pmod(xxhash64("doc_id", "text"), n_docs) < documents_per_language
            )
            .select(lang_index.alias("column"), sanitize_text())
            .mapInArrow(_count_features, "cell long, n long")
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[np.divmod(totals["cell"].to_numpy(), MAX_LANGUAGES)] = totals[
            "n"
        ].to_numpy()

    ngram_counts = counts[:N_FEATURES] + SMOOTHING
    script_counts = counts[N_FEATURES:]
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=0), dtype=np.float32
    )
    # Ignore n-grams unseen in training, which would favour the languages with the least data.
    log_probabilities[~counts[:N_FEATURES].any(axis=1)] = 0
    uses_script = script_counts >= np.maximum(
        MIN_SCRIPT_SHARE * script_counts.sum(axis=0), 1
    )
    return LanguageModel(languages, log_probabilities, uses_script)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, overwriting any that already exist.

    `spans` lists the single-language spans as code point ranges [`start`, `end`). `lang_pred` is
    the language with the highest expected fraction of the letters, with ties broken alphabetically,
    and `score` is that fraction. Rows are processed independently, and texts are not truncated.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model had
    no training examples. Words in a script that no language uses add nothing to the score.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(texts, MAX_CELLS_PER_BATCH // len(model.languages))
        return pa.concat_arrays(
            [_predict(texts[chunk], model, switch_penalty) for chunk in chunks]
        )

    undetermined = struct(lit(UNDETERMINED), lit(0.0), array()).cast(_PREDICTION_SCHEMA)
    prediction = predict(sanitize_text()) if model.languages else undetermined
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's language index on the best path, subtracting `penalty` per switch.

    Texts are decoded together, sorted longest first, so that each step is one vectorised operation
    on the prefix of texts that are still active.
    """
    lengths = np.diff(offsets)
    sorted_starts = offsets[:-1][np.argsort(-lengths)]
    n_active = len(lengths) - np.bincount(lengths, minlength=1).cumsum()[:-1]
    relative_scores = np.empty_like(scores)
    state = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for step, count in enumerate(n_active):
        word_indices = sorted_starts[:count] + step
        state = np.maximum(state[:count], -penalty) + scores.take(word_indices, axis=0)
        state -= state.max(axis=1, keepdims=True)
        relative_scores[word_indices] = state

    # A language that trailed the best one by more than the penalty is reached by switching from it.
    is_switch = arrays.previous(relative_scores < -penalty, offsets, True)
    positions = np.arange(len(scores), dtype=np.int32)
    span_start = np.maximum.accumulate(is_switch * positions[:, None], axis=0)
    path = np.empty(len(scores), np.int64)
    text_starts, ends = offsets[:-1], offsets[1:]
    while (unfinished := ends > text_starts).any():
        text_starts = text_starts[unfinished]
        ends = ends[unfinished]
        language = relative_scores[ends - 1].argmax(axis=1)
        starts = span_start[ends - 1, language]
        path[arrays.concat_ranges(starts, ends - starts)] = np.repeat(
            language, ends - starts
        )
        ends = starts
    return path


def _describe(
    words: Words, indices: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return per-order n-gram features, character offsets and scripts of the words at `indices`."""
    tokens = words.spell(indices).cast(pa.string())
    padded = pc.binary_join_element_wise(tokens, " ", "")
    offsets = arrays.counts_to_offsets(pc.utf8_length(padded).to_numpy())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
        0
    ].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ngrams = arrays.ngram_hashes(
        arrays.mix64(code_points.astype(np.uint64)), offsets, NGRAM_ORDER
    )
    scripts = _RANGE_SCRIPTS[
        np.searchsorted(_RANGE_STARTS, code_points[offsets[:-1]], "right") - 1
    ]
    return (
        [(hashes & N_FEATURES - 1).view(np.int64) for hashes in ngrams],
        offsets,
        scripts,
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and scripts per language.

    Script features are indexed after the n-gram features. `cell` is the flattened
    (feature, language) index.
    """
    for batch in split_batches_by_bytes(batches, 1 << 21):
        for lang_index in pc.unique(batch["column"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["column"], lang_index))
            words = tokenize_unicode_words(texts, digits=False)
            codes, unique_indices = arrays.factorize(words.hashes())
            features, offsets, scripts = _describe(words, unique_indices)
            word_counts = np.bincount(codes)
            size = N_FEATURES + len(_SCRIPTS)
            counts = np.bincount(N_FEATURES + scripts, word_counts, size)
            for ngrams in features:
                counts += np.bincount(
                    ngrams, np.repeat(word_counts, np.diff(offsets)), size
                )
            observed = np.flatnonzero(counts)
            cells = observed * MAX_LANGUAGES + lang_index
            yield pa.record_batch(
                {"cell": cells, "n": counts[observed].astype(np.int64)}
            )


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.StructArray:
    texts_with_letters = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    words = tokenize_unicode_words(texts_with_letters, digits=False)
    scores, has_candidate = model.word_scores(words)
    path = viterbi(scores, words.offsets, penalty)

    span_starts = np.flatnonzero(path != arrays.previous(path, words.offsets, -1))
    word_offsets = np.append(span_starts, len(path))
    span_offsets = np.searchsorted(span_starts, words.offsets)
    span_scores = arrays.segment_sums(scores, word_offsets).astype(np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    starts, ends = _get_code_point_offsets(words)
    span_letters = arrays.segment_sums((ends - starts) * has_candidate, word_offsets)
    expected_letters = arrays.segment_sums(
        odds * (span_letters / odds.sum(axis=1))[:, None], span_offsets
    )
    total_letters = arrays.segment_sums(ends - starts, words.offsets)

    labels = pa.array([*model.languages, UNDETERMINED])
    best_lang = np.where(
        total_letters > 0, expected_letters.argmax(axis=1), len(model.languages)
    )
    fraction = np.minimum(
        expected_letters.max(axis=1) / np.maximum(total_letters, 1), 1
    )
    spans = pa.StructArray.from_arrays(
        [
            starts[span_starts],
            ends[word_offsets[1:] - 1],
            labels.take(path[span_starts]),
        ],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            labels.take(best_lang),
            fraction,
            pa.ListArray.from_arrays(span_offsets, spans),
        ],
        ["lang_pred", "score", "spans"],
    )


def _get_code_point_offsets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets within its text, in code points."""
    byte_to_char = arrays.counts_to_offsets(words.data & 0xC0 != 0x80)
    text_starts = np.repeat(
        byte_to_char[words.text_offsets[:-1]], np.diff(words.offsets)
    )
    return (
        byte_to_char[words.starts] - text_starts,
        byte_to_char[words.starts + words.lengths] - text_starts,
    )
