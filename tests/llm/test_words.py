"""Test tokenization, hashing and connected components against plain Python references."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm.corpus import reference_connected_components
from tickloom.llm import arrays
from tickloom.llm.components import connected_components
from tickloom.llm.words import (
    tokenize_unicode_words,
    slice_by_bytes,
    tokenize_on_whitespace,
)

TEXTS = st.lists(st.text("aB9 \t\n\0.-éÉß—\xa0\u0301ж字😀", max_size=40), max_size=6)


def decode_words(words):
    tokens = words.spell(np.arange(len(words.starts))).to_pylist()
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_tokenizer_splits_on_ascii_whitespace_only(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts])[1:])
    assert decode_words(words) == [
        re.findall(r"[^ \t\n]+", text.replace("B", "b")) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_unicode_tokenizer_extracts_alphanumeric_runs(texts):
    word_pattern = regex.compile(r"字|[[\p{L}\p{M}\p{N}]--字]+", regex.V1)
    expected = [word_pattern.findall(text.lower()) for text in texts]
    assert (
        decode_words(tokenize_unicode_words(pa.array(texts, pa.string()))) == expected
    )


def test_punctuation_can_be_kept_as_tokens():
    words = tokenize_unicode_words(pa.array(["Well... no, 2x!", "?"]), punctuation=True)
    assert decode_words(words) == [["well", "...", "no", ",", "2x", "!"], ["?"]]


def test_hashes_distinguish_words_differing_at_any_position():
    distinct_words = {
        "a" * n + char + "a" * suffix_len
        for n in range(30)
        for char in "b\0"
        for suffix_len in (0, 9)
    }
    hashes = (
        tokenize_on_whitespace(pa.array([" ".join(distinct_words)] * 2))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(distinct_words)
    assert list(hashes[0]) == list(hashes[1])


def test_slices_cover_every_text_once():
    texts = pa.array(["", "a" * 25, "b", "", "c" * 9, "d"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 10)
    ] == [
        ["", "a" * 25],
        ["b", "", "c" * 9],
        ["d"],
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_find_uses_smallest_member_as_root(edges):
    roots = np.arange(20)
    arrays.union_sets(roots, *np.array(edges).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)


def test_connected_components_with_long_chain_star_and_degenerate_edges(
    spark, scattered
):
    chain = Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 100),
    ]
    edges_df = make_df(
        spark, "node bigint, root bigint", [*edges, (None, 3), (900, None)]
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
