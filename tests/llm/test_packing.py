"""Test sequence packing: exact token round trips and the sum-of-squares placement rule."""

import os
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import collect_tuples
from tests.llm.corpus import make_documents, make_documents_with_ids, generate_text
from tickloom.llm import queries
from tickloom.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tickloom.llm.token_ids import Encoder

FRAGMENTS = [
    *" \t\n\x1c\xa0\0aZ7'sΣİß.\u0301字😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'LL",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


def encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.by_word
    assert [*map(list, np.split(ids, offsets[1:-1]))] == [
        encode(tokenizer, t) for t in texts
    ]


def test_encoding_is_correct_after_word_cache_overflow(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("tickloom.llm.token_ids.MAX_REMEMBERED_WORDS", 2)
    for text in ("one two three", "three four one"):
        assert list(encoder.encode(pa.array([text]))[0]) == encode(tokenizer, text)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    ids, _ = Encoder(tokenizer).encode(pa.array(["Two  Words\n"]))
    assert list(ids) == encode(tokenizer, "Two  Words\n")


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    packer, gaps = SumOfSquaresPacker(12), []

    def sum_of_squares(sequence_id, length):
        counts = Counter(
            gap - length * (i == sequence_id) for i, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap), gaps[sequence_id]

    for length in lengths:
        sequence_id, offset = packer.place(length)
        if candidates := [i for i, gap in enumerate(gaps) if gap >= length]:
            min_cost = min(sum_of_squares(i, length) for i in candidates)
            assert sum_of_squares(sequence_id, length) == min_cost
        else:
            gaps.append(12)
            assert sequence_id == len(gaps) - 1
        assert offset == 12 - gaps[sequence_id] <= 12 - length
        gaps[sequence_id] -= length


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer, scattered, tiny_batches
):
    rng = Random(15)
    texts = [None, "", "a " * 63, "a " * 64, generate_text(rng, 3000)]
    texts += [generate_text(rng, rng.randrange(30)) for _ in range(80)]

    def pack(docs):
        return pack_documents(
            docs, queries.tokenizer_path(), capacity=64, shard_bytes=8000
        )

    pieces = pack(make_documents(spark, texts))
    rows = collect_tuples(pieces, *pieces.columns)
    assembled = assemble_sequences(pieces).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    restored = defaultdict(list)
    for doc_id, piece, start, length, _, sequence_id, offset in rows:
        assert start == 64 * piece == len(restored[doc_id])
        restored[doc_id] += list(sequences[sequence_id][offset : offset + length])
    assert list(restored.values()) == [[*encode(tokenizer, text), 0] for text in texts]
    assert max(map(len, sequences.values())) == 64
    assert (
        collect_tuples(
            pack(make_documents(spark, texts).repartition(5)), *pieces.columns
        )
        == rows
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_documents_with_ids(spark, [(1, "a"), (1, "a"), (None, None)])
    pieces = pack_documents(docs, queries.tokenizer_path())
    assert collect_tuples(pieces, "doc_id", "length", "offset") == [
        (None, 1, 4),
        (1, 2, 0),
        (1, 2, 2),
    ]
    assert pack_documents(make_documents(spark, []), queries.tokenizer_path()).isEmpty()


def test_sample_packs_efficiently_with_correct_checksums(spark, tokenizer, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    token_ids = {
        doc.doc_id: np.array([*encode(tokenizer, doc.text), 0], "<u4") for doc in docs
    }
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert all(
        zlib.crc32(token_ids[p.doc_id][p.start :][: p.length]) == p.ids_crc32
        for p in pieces
    )
    assert len({piece.sequence_id for piece in pieces}) < 1.005 * n_tokens / 2048 + 1
