"""TF-IDF passage vectors and latent semantic analysis using a distributed randomised SVD."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import arrays
from tickloom.llm.words import tokenize_unicode_words, split_batches_by_bytes

PASSAGE_WORDS = 32
PASSAGE_STRIDE = PASSAGE_WORDS // 2
# Number of hash buckets for words. The extra term ID `N_TERMS` pads short passages.
N_TERMS = 1 << 19

_VALUES_PER_CHUNK = 1 << 13
_CACHED_ROWS = 32
# Increase in sqrt(count) for each additional occurrence of a term.
_SQRT_INCREMENTS = np.diff(np.sqrt(np.arange(PASSAGE_WORDS + 1, dtype=np.float32)))


@dataclass(frozen=True)
class Passages:
    """Sliding windows over all words in a batch of texts. Each text's last one is end-aligned."""

    hashes: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, stride: int = PASSAGE_STRIDE) -> "Passages":
        words = tokenize_unicode_words(texts)
        word_counts = np.diff(words.offsets)
        last_starts = np.maximum(word_counts - PASSAGE_WORDS, 0)
        n_passages = (word_counts > 0) - (-last_starts // stride)
        text_ids = np.repeat(np.arange(len(word_counts)), n_passages)
        starts = words.offsets[text_ids] + np.minimum(
            arrays.concat_ranges(0, n_passages) * stride, last_starts[text_ids]
        )
        return cls(words.hashes(), words.offsets, text_ids, starts)

    def words(
        self, rows: np.ndarray | slice, before: int = 0, after: int = 0
    ) -> np.ndarray:
        """Return word hashes of the selected passages and context, zero-padded outside the text."""
        return self._windows(self.hashes, 0, rows, before, after)

    def terms(self) -> np.ndarray:
        """Return the sorted term IDs of each passage."""
        terms = self._windows(to_terms(self.hashes), N_TERMS, slice(None), 0, 0)
        terms.sort(axis=1)
        return terms

    def _windows(
        self,
        values: np.ndarray,
        fill_value: int,
        rows: np.ndarray | slice,
        before: int,
        after: int,
    ) -> np.ndarray:
        starts = self.starts[rows]
        text_ids = self.text[rows]
        width = before + PASSAGE_WORDS + after
        padded = np.pad(values, (before, width))
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        text_start = self.offsets[text_ids] - starts + before
        text_end = self.offsets[text_ids + 1] - starts + before
        clipped = np.flatnonzero((text_start > 0) | (text_end < width))
        positions = np.arange(width)
        in_bounds = (positions >= text_start[clipped, None]) & (
            positions < text_end[clipped, None]
        )
        windows[clipped] = np.where(in_bounds, windows[clipped], fill_value)
        return windows


def to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term IDs."""
    return (hashes & N_TERMS - 1).astype(np.int32)


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix with a fixed number of entries per row (ELLPACK). Duplicates are summed."""

    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return `A @ dense` for this matrix `A`, computed in row blocks that fit the CPU cache."""
        product = np.empty((len(self.columns), 1, dense.shape[1]), np.float32)
        for start in range(0, len(product), _CACHED_ROWS):
            rows = slice(start, start + _CACHED_ROWS)
            np.matmul(
                self.values[rows, None],
                dense.take(self.columns[rows], 0),
                out=product[rows],
            )
        return product[:, 0]

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Return `A.T @ A @ dense` for this matrix `A`."""
        width = self.columns.shape[1]
        entries = np.flatnonzero(self.values)
        keys = np.sort(self.columns.ravel()[entries].astype(np.int64) << 32 | entries)
        entries = keys & 0xFFFFFFFF
        counts = np.bincount(keys >> 32, minlength=len(dense))
        # Split each column across as many fixed-width rows of the transpose as its entries need.
        offsets = arrays.counts_to_offsets(-(-counts // width))
        slots = arrays.concat_ranges(offsets[:-1] * width, counts)
        transposed = SparseRows(
            *(np.zeros((offsets[-1], width), dtype) for dtype in ("i8", "f4"))
        )
        transposed.columns.ravel()[slots] = entries // width
        transposed.values.ravel()[slots] = self.values.ravel()[entries]
        return arrays.segment_sums(transposed.times(self.times(dense)), offsets)


@dataclass(frozen=True)
class TfIdf:
    """Converts passages to L2-normalised TF-IDF vectors, then restricts them to a vocabulary.

    Out-of-vocabulary terms still contribute to the norm, which preserves cosine similarity with
    texts that use only vocabulary terms. Term frequency is the square root of the count, so that
    frequently repeated words do not dominate.
    """

    idf: np.ndarray
    column_of_term: np.ndarray
    n_columns: int

    @classmethod
    def over_terms_of(cls, passages: Passages, idf: np.ndarray) -> "TfIdf":
        vocabulary = np.unique(to_terms(passages.hashes))
        column_of_term = np.full(N_TERMS + 1, -1, np.int32)
        column_of_term[vocabulary] = np.arange(len(vocabulary))
        return cls(idf, column_of_term, len(vocabulary))

    def vectors(self, passages: Passages) -> SparseRows:
        terms = passages.terms()
        weights = self.idf.take(terms)
        columns = self.column_of_term.take(terms)
        positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
        repeats = positions - np.maximum.accumulate(
            (terms != np.roll(terms, 1, 1)) * positions, axis=1
        )
        weights /= np.sqrt(np.einsum("ij,ij->i", weights, weights))[:, None]
        return SparseRows(
            columns, weights * _SQRT_INCREMENTS.take(repeats) * (columns >= 0)
        )


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, float]:
    """Return each term's smoothed IDF over the passages of `docs`, and the passage count."""

    def count_terms(texts: pa.Array, totals: np.ndarray) -> None:
        terms = Passages.of(texts, PASSAGE_WORDS).terms()
        np.add.at(
            totals, terms[(np.diff(terms, prepend=-1) != 0) & (terms < N_TERMS)], 1.0
        )
        totals[N_TERMS] += len(terms)

    totals = sum_over_texts(docs, count_terms, (N_TERMS + 1,))
    idf = np.log1p((totals[N_TERMS] + 1) / (totals + 1)).astype(np.float32)
    idf[N_TERMS] = 0
    return idf, totals[N_TERMS]


def compute_latent_basis(
    docs: DataFrame,
    n_passages: float,
    queries: SparseRows,
    vectorizer: TfIdf,
    rank: int,
    passes: int = 1,
) -> np.ndarray:
    """Return the top right singular vectors of the passage matrix of `docs` stacked on `queries`.

    The corpus and queries get equal total weight, since rare query terms would otherwise be lost
    from the latent space. A random Gaussian matrix is multiplied by the Gram matrix once per pass
    over the documents, and the vectors are recovered from the final product with the Nyström
    method (Halko, Martinsson and Tropp, 2011).
    """
    gaussian = np.random.default_rng(0).standard_normal(
        (vectorizer.n_columns, rank + 8), np.float32
    )
    product = queries.gram_times(gaussian)
    for _ in range(passes):
        basis = np.ascontiguousarray(np.linalg.qr(product).Q, np.float32)
        product = _multiply_corpus_gram(docs, vectorizer, basis) / max(n_passages, 1)
        product += queries.gram_times(basis) / len(queries.columns)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > eigenvalues.max() * 1e-6
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False).U[:, :rank], np.float32
    )


def sum_over_texts(
    docs: DataFrame,
    update_fn: Callable[[pa.Array, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate the `text` column into an array of the given shape.

    Each task calls `update_fn(texts, totals)` to update its partial sum in place. The partial sums
    are then split into chunks and merged by chunk index.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in split_batches_by_bytes(batches):
            update_fn(batch["text"], totals)
        chunks = np.pad(totals.ravel(), (0, -totals.size % _VALUES_PER_CHUNK)).reshape(
            -1, _VALUES_PER_CHUNK
        )
        yield pa.record_batch(
            {"part": np.arange(len(chunks)), "values": [*map(bytes, chunks)]}
        )

    def merge(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(row.as_buffer())
            for batch in batches
            for row in batch["values"]
        )
        yield pa.record_batch({"part": [key[0].as_py()], "values": [bytes(total)]})

    schema = "part long, values binary"
    partial_sums = docs.select("text").mapInArrow(accumulate, schema)
    chunks = sorted(partial_sums.groupBy("part").applyInArrow(merge, schema).collect())
    totals = np.frombuffer(b"".join(values for _, values in chunks))
    return totals[: np.prod(shape)].reshape(shape) if chunks else np.zeros(shape)


def _multiply_corpus_gram(
    docs: DataFrame, vectorizer: TfIdf, basis: np.ndarray
) -> np.ndarray:
    def add_gram_product(texts: pa.Array, totals: np.ndarray) -> None:
        totals += vectorizer.vectors(Passages.of(texts, PASSAGE_WORDS)).gram_times(
            basis
        )

    return sum_over_texts(docs, add_gram_product, basis.shape)
