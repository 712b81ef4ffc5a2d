"""Detect documents that contain a benchmark item, verbatim or paraphrased.

TF-IDF vectors of document and item passages are projected into a latent space, where pairs with
high cosine similarity become candidates. A candidate is a leak if the two share a long subsequence
of words, or a shorter one that is contiguous or accompanied by the item's answer.

Documents are only scanned, never shuffled. The benchmark is processed in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    regexp_extract,
    struct,
    zeroifnull,
)

from tickloom.llm import latent
from tickloom.llm.latent import PASSAGE_WORDS, Passages, TfIdf
from tickloom.llm.words import (
    tokenize_unicode_words,
    split_batches_by_bytes,
    sanitize_text,
)
from tickloom.workspace import materialize

# An item with no explicit answer is treated as a completion task: its last words are the answer.
CLOSING_WORDS = 3
# Number of context words to include on each side of a retrieved document passage.
CONTEXT_WORDS = PASSAGE_WORDS

_ANSWER_PATTERN = r"(?is).*\banswer\s*:(.*)"
_LEAK_SCHEMA = "doc_id long, item_id long, overlap double, answer_found boolean"
_MAX_SCORES_PER_BATCH = 1 << 21
_PAIR_BATCH_SIZE = 1 << 10


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a benchmark passage as leaked.

    Overlap with a document is the fraction of the passage's words in their longest common
    subsequence (LCS), or the IDF-weighted fraction if that is lower. A leak must meet one of:

    - `min_overlap` and `min_words`
    - `min_answered_overlap` and `min_answered_words`, with the answer present
    - `min_quoted_words` consecutive matching words

    Retrieval uses `rank` dimensions and a similarity threshold of `min_cosine`, which is scaled
    down for items shorter than a full passage.
    """

    min_overlap: float = 0.7
    min_words: int = 8
    min_answered_overlap: float = 0.5
    min_answered_words: int = 12
    min_quoted_words: int = 13
    min_cosine: float = 0.3
    rank: int = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return a `contaminated` flag and the number of leaked items for each row of `docs`.

    `benchmark` has `item_id`, `text` and optionally `answer`. A missing answer falls back to the
    text after "Answer:", then to the item's last words. The output columns `item_id`, `overlap` and
    `answer_found` describe the best match (ties go to the lowest id), and are null, 0 and false for
    a clean document.

    Matching ignores case and punctuation, and texts are never truncated. Null or empty texts, rows
    without an id and items shorter than `min_words` never match, and an empty benchmark flags
    nothing. Rows with the same id get the same result. Other columns are ignored.
    """
    best_match = F.min(struct(-col("overlap"), "item_id", "answer_found"))
    leaks = _find_leaks(docs, benchmark, criteria, block_chars)
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("overlap").alias("overlap"),
        best_match.alias("closest"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            col("closest.item_id").alias("item_id"),
            zeroifnull("overlap").alias("overlap"),
            coalesce("closest.answer_found", lit(False)).alias("answer_found"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    contaminated_ids = (
        find_contamination(docs, benchmark, criteria)
        .filter("contaminated")
        .select("doc_id")
    )
    return docs.join(materialize(contaminated_ids), "doc_id", "left_anti").select(
        *docs.columns
    )


def weighted_lcs(
    left: np.ndarray, weights: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the maximum total weight of a common subsequence of `left` and `right`, per row."""
    scores = np.zeros((len(right), right.shape[1] + 1), np.float32)
    for word, weight in zip(left.T, weights.T):
        extended = scores[:, :-1] + (right == word[:, None]) * weight[:, None]
        np.maximum.accumulate(
            np.maximum(scores[:, 1:], extended), axis=1, out=scores[:, 1:]
        )
    return scores[:, -1]


def longest_common_run(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length in words of the longest common substring, per row. 0 marks padding."""
    run_lengths = np.zeros((len(right), right.shape[1] + 1), np.int32)
    max_lengths = np.zeros(len(right), np.int32)
    for word in left.T[:, :, None]:
        run_lengths[:, 1:] = (run_lengths[:, :-1] + 1) * ((right == word) & (word != 0))
        np.maximum(max_lengths, run_lengths.max(axis=1), out=max_lengths)
    return max_lengths


def _longest_true_run(flags: np.ndarray) -> np.ndarray:
    positions = np.arange(1, flags.shape[1] + 1)
    return (positions - np.maximum.accumulate(~flags * positions, axis=1)).max(axis=1)


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria, block_chars: int
) -> DataFrame:
    """Return one row per (document, leaked item) pair."""
    docs = docs.select(col("doc_id").cast("long"), sanitize_text())
    idf, n_passages = latent.compute_idf(docs)
    block_leaks = []
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        passages = Passages.of(items["text"])
        if len(passages.starts):
            tfidf = TfIdf.over_terms_of(passages, idf)
            queries = tfidf.vectors(passages)
            basis = latent.compute_latent_basis(
                docs, n_passages, queries, tfidf, criteria.rank
            )
            index = _ItemIndex(items, passages, tfidf, basis, criteria)
            block_leaks.append(materialize(docs.mapInArrow(index.search, _LEAK_SCHEMA)))
    return (
        reduce(
            DataFrame.union,
            block_leaks or [docs.sparkSession.createDataFrame([], _LEAK_SCHEMA)],
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("overlap").alias("overlap"),
            F.max("answer_found").alias("answer_found"),
        )
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Stream the sorted items in blocks, so that only one block is held in memory at a time."""
    inline_answer = regexp_extract(sanitize_text(), f"^{_ANSWER_PATTERN}", 1)
    answer = (
        nullif(sanitize_text("answer"), lit(""))
        if "answer" in benchmark.columns
        else inline_answer
    )
    items = benchmark.filter(col("item_id").isNotNull()).select(
        col("item_id").cast("long"),
        sanitize_text(),
        coalesce(answer, inline_answer).alias("answer"),
    )
    block, n_chars = [], 0
    for item in materialize(items.distinct().orderBy(*items.columns)).toLocalIterator():
        block.append(item.asDict())
        if (n_chars := n_chars + len(item.text) + len(item.answer) + 1) >= block_chars:
            yield pa.RecordBatch.from_pylist(block)
            block, n_chars = [], 0
    if block:
        yield pa.RecordBatch.from_pylist(block)


class _ItemIndex:
    """A latent-space index over one block of benchmark items, queried by each task's documents."""

    def __init__(
        self,
        items: pa.RecordBatch,
        passages: Passages,
        tfidf: TfIdf,
        basis: np.ndarray,
        criteria: LeakCriteria,
    ):
        self._space = tfidf
        self._basis = basis
        self._criteria = criteria
        self._item_ids = items["item_id"].to_numpy()[passages.text]
        self._words = passages.words(slice(None))
        self._weights = tfidf.idf[latent.to_terms(self._words)] * (self._words != 0)
        self._words_to_end = passages.offsets[passages.text + 1] - passages.starts

        answer_tokens = tokenize_unicode_words(items["answer"])
        answers = np.split(answer_tokens.hashes(), answer_tokens.offsets[1:-1])
        texts = np.split(passages.hashes, passages.offsets[1:-1])
        self._answers = [
            answers[item] if len(answers[item]) else texts[item][-CLOSING_WORDS:]
            for item in passages.text
        ]

        # Projection reduces a vector's norm, so rescale to give each passage a self-similarity of 1.
        projected = tfidf.vectors(passages).times(basis)
        self._directions = projected / np.maximum(
            (projected**2).sum(1, keepdims=True), 1e-12
        )
        fill_ratio = np.count_nonzero(self._words, axis=1) / PASSAGE_WORDS
        self._least_cosines = (criteria.min_cosine * np.sqrt(fill_ratio)).astype(
            np.float32
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            passages = Passages.of(batch["text"])
            for doc_rows, item_rows in self._candidates(passages):
                yield self._confirm(batch["doc_id"], passages, doc_rows, item_rows)

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (document passage, item passage) pairs that meet the cosine threshold."""
        projected = self._space.vectors(passages).times(self._basis)
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(self._directions))
        for offset in range(0, len(projected), batch_size):
            cosines = projected[offset : offset + batch_size] @ self._directions.T
            pairs = np.flatnonzero(cosines >= self._least_cosines)
            for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
                doc_rows, item_rows = np.divmod(
                    pairs[start : start + _PAIR_BATCH_SIZE], cosines.shape[1]
                )
                yield offset + doc_rows, item_rows

    def _confirm(
        self,
        doc_ids: pa.Array,
        passages: Passages,
        doc_rows: np.ndarray,
        item_rows: np.ndarray,
    ) -> pa.RecordBatch:
        criteria = self._criteria
        words = self._words[item_rows]
        weights = self._weights[item_rows]
        context = passages.words(doc_rows, CONTEXT_WORDS, CONTEXT_WORDS)
        # Bag-of-words overlap is an upper bound on LCS overlap, so most pairs can skip alignment.
        in_context = (words[:, :, None] == context[:, None, :]).any(axis=2)
        upper_bound = (weights * in_context).sum(axis=1) / weights.sum(axis=1)
        may_overlap = upper_bound.round(4) >= min(
            criteria.min_overlap, criteria.min_answered_overlap
        )
        may_quote = (
            _longest_true_run(in_context & (words != 0)) >= criteria.min_quoted_words
        )
        shortlist = np.flatnonzero(may_overlap | may_quote)
        doc_rows = doc_rows[shortlist]
        item_rows = item_rows[shortlist]
        words = words[shortlist]
        weights = weights[shortlist]
        lcs_length = weighted_lcs(words, words != 0, context[shortlist])
        weighted_overlap = weighted_lcs(
            words, weights, context[shortlist]
        ) / weights.sum(axis=1)
        overlap = np.minimum(
            lcs_length / np.count_nonzero(words, axis=1), weighted_overlap
        ).round(4)

        is_leak = (overlap >= criteria.min_overlap) & (lcs_length >= criteria.min_words)
        is_leak |= (
            longest_common_run(words, context[shortlist]) >= criteria.min_quoted_words
        )
        is_paraphrase = (overlap >= criteria.min_answered_overlap) & (
            lcs_length >= criteria.min_answered_words
        )
        answer_found = np.zeros(len(doc_rows), bool)
        for pair in np.flatnonzero(is_leak | is_paraphrase):
            answer_found[pair] = self._has_answer(
                passages, doc_rows[[pair]], item_rows[pair]
            )
        columns = {
            "doc_id": doc_ids.take(passages.text[doc_rows]),
            "item_id": self._item_ids[item_rows],
            "overlap": overlap,
            "answer_found": answer_found,
        }
        return pa.record_batch(columns).filter(is_leak | answer_found)

    def _has_answer(
        self, passages: Passages, doc_row: np.ndarray, item_row: int
    ) -> bool:
        """Check for the answer between the passage and the item's expected end, plus context."""
        answer = self._answers[item_row]
        words_after = self._words_to_end[item_row] + len(answer) + CONTEXT_WORDS
        return (
            answer.tobytes()
            in passages.words(doc_row, CONTEXT_WORDS, words_after).tobytes()
        )
