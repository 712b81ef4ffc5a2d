"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tickloom.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    mix64,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
)

SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Unicode character name prefixes for scripts that are written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    _, offsets, data = (texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `target_bytes` each, to bound memory usage."""
    slice_ids = utf8_bytes(texts)[1][:-1] // target_bytes
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], target_bytes)
    )


@dataclass(frozen=True)
class Words:
    """Word byte spans in `data`. Text `i` starts at byte `text_offsets[i]` and word `offsets[i]`."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray,
        *breaks: np.ndarray,
    ) -> "Words":
        """Build words from runs of bytes in `word_mask`, also splitting before each of `breaks`."""
        padded_mask = np.concatenate([[False], word_mask, [False]])
        continues_word = padded_mask[:-1] & padded_mask[1:]
        continues_word[np.concatenate([text_offsets, *breaks])] = False
        starts = np.flatnonzero(padded_mask[1:] ^ continues_word)
        ends = np.flatnonzero(padded_mask[:-1] ^ continues_word)
        return cls(
            data,
            text_offsets,
            starts,
            ends - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from all of its bytes, in eight-byte blocks."""
        loads = _unaligned_loads(self.data)
        hashes = mix64(
            loads[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        )
        hashes += self.lengths.view(np.uint64) * GOLDEN_GAMMA
        long_idx = np.flatnonzero(self.lengths > 8)
        block_counts = (self.lengths[long_idx] - 1) >> 3
        word_idx = np.repeat(long_idx, block_counts)
        byte_offsets = concat_ranges(1, block_counts) * 8
        tail_blocks = loads[self.starts[word_idx] + byte_offsets]
        tail_blocks &= _LOW_BYTE_MASKS.take(
            self.lengths[word_idx] - byte_offsets, mode="clip"
        )
        tail_blocks = mix64(tail_blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] = mix64(hashes[long_idx]) + segment_sums(
            tail_blocks, counts_to_offsets(block_counts)
        )
        return hashes

    def spell(self, indices: np.ndarray) -> pa.LargeStringArray:
        """Return the words at `indices` as strings."""
        lengths = self.lengths[indices]
        buffers = (
            counts_to_offsets(lengths),
            self.data[concat_ranges(self.starts[indices], lengths)],
        )
        return pa.LargeStringArray.from_buffers(
            len(lengths), *map(pa.py_buffer, buffers)
        )


def tokenize_on_whitespace(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts on ASCII whitespace, lower-casing ASCII letters by default."""
    data, text_offsets = utf8_bytes(pc.ascii_lower(texts) if lower else texts)
    return Words.cut(data, text_offsets, ~_is_space(data))


def tokenize_unicode_words(
    texts: pa.Array, digits: bool = True, punctuation: bool = False
) -> Words:
    """Split texts into lower-cased runs of letters, marks and optionally `digits`, in any script.

    Each Chinese or Japanese character is a separate word. With `punctuation`, each run of the
    remaining characters, excluding ASCII whitespace, is also a word.
    """
    data, text_offsets = utf8_bytes(pc.utf8_lower(texts))
    word_mask = _between(data, "a", "z") | (data >= 0x80)
    if digits:
        word_mask |= _between(data, "0", "9")

    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    encoded = _unaligned_loads(data)[lead_idx] & _LOW_BYTE_MASKS[widths]
    codes, unique_idx = factorize(encoded)
    characters = [raw.decode() for raw in encoded[unique_idx].view("S8")]
    word_categories = "LMN" if digits else "LM"
    is_non_word = np.array(
        [unicodedata.category(c)[0] not in word_categories for c in characters], bool
    )[codes]
    is_unspaced = np.array(
        [unicodedata.name(c, "").startswith(_UNSPACED_SCRIPTS) for c in characters],
        bool,
    )
    word_mask[concat_ranges(lead_idx[is_non_word], widths[is_non_word])] = False
    breaks = [lead_idx[is_unspaced[codes]], (lead_idx + widths)[is_unspaced[codes]]]
    if punctuation:
        word_mask, breaks = ~_is_space(data), [
            *breaks,
            np.flatnonzero(np.diff(word_mask)) + 1,
        ]
    return Words.cut(data, text_offsets, word_mask, *breaks)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | _between(data, "\t", "\r")


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return (data >= ord(low)) & (data <= ord(high))


def _unaligned_loads(data: np.ndarray) -> np.ndarray:
    """Return an array whose element `i` is the little-endian uint64 starting at byte `i`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
