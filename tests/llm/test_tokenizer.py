"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
import sys
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gapline.llm import queries
from gapline.llm.merge_tree import MinTree, MinTrees
from gapline.llm.tokenizer import DEFAULT_RANK_FILE, SPLIT_PATTERN, BytePairTokenizer
from gapline.operators.reshape import create_small_dataframe
from tests.llm.corpora import make_edge_case_rows, sort_rows
from tests.support import get_physical_plan

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return BytePairTokenizer.from_file()


@pytest.fixture(scope="module")
def encode():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(tokenizer, encode, texts):
    ids = tokenizer.encode_batch(pa.array(texts, pa.binary()))
    assert [
        text
        for text, actual_ids in zip(texts, ids.to_pylist())
        if actual_ids != encode(text)
    ] == []
    assert tokenizer.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


def test_query_matches_tiktoken_on_sample_data(sample, sample_texts, encode):
    def compute_count_and_digests(text):
        ids = encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (id_, *compute_count_and_digests(text)) for id_, text in sample_texts.items()
    ]
    assert sort_rows(
        queries.token_round_trip(sample.spark, sample.root).collect()
    ) == sort_rows(expected)


def test_plan_encodes_text_once_when_token_ids_are_reused(sample):
    assert (
        get_physical_plan(queries.token_round_trip(sample.spark, sample.root)).count(
            "coalesce(text"
        )
        == 1
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab '\n\t\x1c\x85\xa0 s1½é")))
def test_encoding_matches_tiktoken_on_arbitrary_text(tokenizer, encode, texts):
    assert_matches_tiktoken(tokenizer, encode, texts)


def test_unicode_splitting_matches_tiktoken(tokenizer, encode):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0x34000 or 0xE0000 <= code < 0xE0200
    ]
    assert_matches_tiktoken(
        tokenizer,
        encode,
        [f"{c}'s" for c in characters if unicodedata.category(c) != "Cs"],
    )


def test_long_pieces_ties_and_special_token_literals_match_tiktoken(tokenizer, encode):
    letters = "".join(random.Random(0).choices("abcdeth", k=9000))
    assert_matches_tiktoken(
        tokenizer,
        encode,
        ["a" * 20_001, " " * 5000 + "x", letters, "=" * 999, "<|endoftext|>"],
    )


def test_single_and_batched_pieces_match_tiktoken(tokenizer, encode):
    rng = random.Random(1)
    words = ["".join(rng.choices("abeht", k=40)) for _ in range(100)]
    for batch in (words[:50], *([word] for word in words[50:]), ["ab" * 100_000]):
        assert_matches_tiktoken(tokenizer, encode, batch)


@pytest.mark.parametrize("room", [0, 2**30])
def test_token_ids_do_not_depend_on_cache_size(tokenizer, encode, monkeypatch, room):
    monkeypatch.setattr("gapline.llm.tokenizer._KNOWN_BYTES", room)
    rng = random.Random(room)
    words = ["".join(rng.choices("abeht", k=9)) for _ in range(60)]
    for _ in range(5):
        assert_matches_tiktoken(
            tokenizer, encode, [" ".join(rng.choices(words, k=30)), "the"]
        )


def test_leftmost_tied_pair_merges_first_and_exact_vocab_match_skips_merging():
    tokenizer = BytePairTokenizer(BYTE_VOCAB | {b"aa": 256, b"xyz": 257})
    ids = tokenizer.encode_batch(pa.array([b"aaa", b"xyz", b"xyzx"]))
    assert ids.to_pylist() == [[256, 97], [257], [120, 121, 122, 120]]


def test_batched_trees_track_leftmost_minimum():
    rng = np.random.default_rng(0)
    leaves = rng.integers(5, size=(20, 16))
    trees = MinTrees(leaves)
    tree_indices = np.arange(20)
    for positions, values in zip(
        rng.integers(16, size=(200, 20)), rng.integers(9, size=(200, 20))
    ):
        trees.update(tree_indices, positions, values)
        leaves[tree_indices, positions] = values
        np.testing.assert_array_equal(
            trees.minimum(tree_indices), (leaves.min(axis=1), leaves.argmin(axis=1))
        )


def test_single_tree_tracks_leftmost_minimum():
    rng = np.random.default_rng(0)
    leaves = rng.integers(5, size=16)
    tree = MinTree(leaves)
    for position, value in rng.integers((16, 9), size=(500, 2)).tolist():
        tree.set(position, value)
        leaves[position] = value
        assert tree.least() == (leaves.min(), leaves.argmin())


def test_edge_case_rows_round_trip(tokenizer, encode, odd_docs, no_docs):
    rows = (
        tokenizer.decode(tokenizer.encode(odd_docs))
        .select("doc_id", "token_ids", "decoded")
        .collect()
    )
    assert sort_rows(rows) == sort_rows(
        (id_, encode(text or ""), (text or "").encode())
        for id_, text in make_edge_case_rows()
    )
    assert tokenizer.decode(tokenizer.encode(no_docs)).collect() == []


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [[64], [], None, [64, None], [-1], [64, 50256], [65]]
    decoded = tokenizer.decode(
        create_small_dataframe(
            spark, enumerate(id_lists), "n int, token_ids array<int>"
        ).coalesce(1)
    )
    assert [row.decoded for row in decoded.sort("n").collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
        b"b",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairTokenizer({b"a": 0})
