"""NumPy steps that the tasks of several operators share.

Ragged data is a flat array plus `offsets`: run `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The offsets of consecutive runs with these lengths."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every value, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`arange(start, start + count)` for every pair, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of every run along the first axis; zero for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros((len(filled), *values.shape[1:]), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def previous(
    values: np.ndarray, offsets: np.ndarray, first: np.ndarray | int
) -> np.ndarray:
    """Every value's predecessor in its run, and `first` at the start of a run."""
    shifted = np.roll(values, 1, axis=0)
    shifted[offsets[:-1][np.diff(offsets) > 0]] = first
    return shifted


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Hashes of the 1-grams, 2-grams and so on that end at each position. Runs are padded."""
    grams = hashes
    yield grams
    for padding in range(1, order):
        grams = mix64(previous(grams, offsets, padding) * GOLDEN_GAMMA + hashes)
        yield grams


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct keys. Returns every key's number, and a position for every number."""
    codes, distinct = pd.factorize(keys)
    examples = np.empty(len(distinct), np.int64)
    examples[codes] = np.arange(len(codes))
    return codes, examples


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair in place. `roots` maps an element to the least of its set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(above := roots[roots], roots):
            roots[:] = above


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
