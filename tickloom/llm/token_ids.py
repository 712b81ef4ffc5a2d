"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tickloom.llm import arrays
from tickloom.llm.words import (
    split_batches_by_bytes,
    tokenize_on_whitespace,
    sanitize_text,
)

MAX_REMEMBERED_WORDS = 2_000_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORDS_PER_CALL = 100
# A tokenizer is treated as case- and whitespace-insensitive if it encodes these texts to the same
# ids as their lower-cased words.
_PROBE_TEXTS = [
    "One  WORD,\tthen\r\nanother: it's 42 e\u0301 «ß» 字 . ?",
    " a\x0bb\x0cc \n\n",
]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Encode each text, append `eos_id`, and split the ids into pieces of at most `max_length`.

    Returns `doc_id`, `piece`, `start`, `length`, and `ids` as little-endian unsigned 32-bit
    integers. The tokenizer is loaded on the driver and broadcast, so executors don't need the file.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for batch in split_batches_by_bytes(batches, 1 << 21):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = arrays.concat_ranges(0, n_pieces)
            piece_lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_length, max_length
            )
            buffers = (
                None,
                pa.py_buffer(arrays.counts_to_offsets(piece_lengths) * 4),
                pa.py_buffer(ids),
            )
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(piece_idx), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": piece_lengths,
                    "ids": packed_ids.cast(pa.binary()),
                }
            )

    return docs.select(col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


class Encoder:
    """Encodes whole texts without special tokens.

    If the tokenizer is case- and whitespace-insensitive, texts can be encoded word by word. Each
    distinct word is then encoded once and cached, which is many times faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added_tokens]
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._forget()
        probes = pa.array(_PROBE_TEXTS)
        self.by_word = all(
            map(np.array_equal, self._by_text(probes), self._by_word(probes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        return self._by_word(texts) if self.by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
            for text in texts
        ]
        return np.fromiter(chain(*ids), np.uint32), arrays.counts_to_offsets(
            [*map(len, ids)]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > MAX_REMEMBERED_WORDS:
            self._forget()
        words = tokenize_on_whitespace(texts)
        if any(token in words.data.tobytes() for token in self._added_tokens):
            # Added tokens are matched before the tokenizer lower-cases, so preserve case.
            words = tokenize_on_whitespace(texts, lower=False)
        hashes = words.hashes()
        codes, unique_idx = arrays.factorize(hashes)
        order = np.argsort(hashes[unique_idx])
        unique_hashes = hashes[unique_idx[order]]
        positions = np.searchsorted(self._hashes, unique_hashes)
        is_new = self._hashes.take(positions, mode="clip") != unique_hashes
        self._remember(
            positions[is_new],
            unique_hashes[is_new],
            words.spell(unique_idx[order[is_new]]).to_pylist(),
        )

        spans = np.empty((len(unique_hashes), 2), np.int64)
        spans[order] = self._spans[positions + np.cumsum(is_new) - is_new]
        starts, counts = spans.take(codes, axis=0).T
        return (
            self._ids[arrays.concat_ranges(starts, counts)],
            arrays.counts_to_offsets(counts)[words.offsets],
        )

    def _forget(self) -> None:
        """Reset the cache to just the empty word. `_spans` holds each hash's start and count in `_ids`."""
        self._hashes, self._spans = np.zeros(1, np.uint64), np.zeros((1, 2), np.uint32)
        self._ids = np.zeros(0, np.uint32)

    def _remember(
        self, positions: np.ndarray, hashes: np.ndarray, words: list[str]
    ) -> None:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(counts, start + np.array(encoded.word_ids, np.int64), 1)
        spans = np.column_stack(
            [len(self._ids) + arrays.counts_to_offsets(counts)[:-1], counts]
        )
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._spans = np.insert(self._spans, positions, spans, axis=0)
        self._ids = np.concatenate([self._ids, np.array(ids, np.uint32)])
