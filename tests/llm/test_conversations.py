"""Tests for the conversation trie against brute-force prefix enumeration. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gapline.llm.conversations import prefix_trie, build_turn_paths
from gapline.llm.ternary_tree import ROOT, TernaryTree, median_order
from gapline.operators.reshape import create_small_dataframe
from gapline.session import setting
from tests.llm.corpora import generate_text, sort_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    """Map each conversation ID to its ordered list of (role, text) turns."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv.items()
    }


def brute_force_prefixes(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    n_children = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    n_leaves = Counter()
    saved_tokens = Counter()
    for prefix, conv_ids in ids_by_prefix.items():
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        for depth in range(len(prefix) + 1):
            n_leaves[prefix[:depth]] += not n_children[prefix]
            saved_tokens[prefix[:depth]] += (len(conv_ids) - 1) * n_words
    for prefix, conv_ids in ids_by_prefix.items():
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        yield conv_ids[0], len(prefix), parent, *counts, hashlib.sha256(
            ending_ids.encode()
        ).hexdigest()


@pytest.mark.parametrize("shard_turns", [1, 17, 100_000])
def test_trie_matches_brute_force_for_any_shard_size(spark, shard_turns):
    rng = random.Random(shard_turns)
    texts = ["hi", "a b\tc", "one\x0btwo  three four"]
    rows = [
        (conv_id, turn, "user", texts[0] if conv_id % 3 == 0 else rng.choice(texts))
        for conv_id in rng.sample(range(-500, 2000), 300)
        for turn in range(3 if conv_id % 3 == 0 else rng.randint(1, 6))
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        nodes = prefix_trie(
            build_turn_paths(create_small_dataframe(spark, rows, TURNS_SCHEMA)),
            shard_turns,
        ).collect()
    assert sort_rows(nodes) == sort_rows(
        brute_force_prefixes(group_turns_by_conversation(rows))
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, None, None),
        (2, 5, "", ""),
        (None, 0, "user", "lost"),
        (3, 0, "a", "b:c"),
        (4, 0, "a:b", "c"),
    ]
    rows += [
        (5, 0, "user", "b"),
        (5, 0, "user", "a"),
        (5, None, "user", "z"),
        *[(6, 1, "user", "twice")] * 2,
    ]
    rows += [(7, turn, "user", text) for turn, text in enumerate("za")]
    rows += [(n, 0, "x", generate_text(1, 90_000)) for n in (8, 9)]
    turns = with_conflicting_columns(
        create_small_dataframe(spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS path", "2 AS placed")
    assert sort_rows(prefix_trie(build_turn_paths(turns), 4).collect()) == sort_rows(
        brute_force_prefixes(group_turns_by_conversation(rows))
    )
    assert (
        prefix_trie(
            build_turn_paths(create_small_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_conversations_without_turns_end_at_the_root(spark):
    paths = build_turn_paths(
        create_small_dataframe(
            spark, [(n, 0, "user", "hi") for n in (2, 10, 3)], TURNS_SCHEMA
        )
    )
    empty_paths = paths.withColumn(
        "path", F.when(F.col("conv_id") > 2, F.slice("path", 1, 0))
    )
    assert sort_rows(prefix_trie(empty_paths, 1).collect()) == list(
        brute_force_prefixes({2: [], 3: [], 10: []})
    )


def test_long_shared_prefix_is_merged_across_shards(spark):
    turns = spark.range(3 * 5000).selectExpr(
        "id % 3 AS conv_id", "id AS turn", "'user' AS role", "'go on' AS text"
    )
    nodes = (
        prefix_trie(build_turn_paths(turns), 100)
        .select("depth", "n_convs", "n_leaves", "saved_tokens")
        .collect()
    )
    assert sorted(map(tuple, nodes)) == [
        (depth, 3, 1, 4 * min(5000, 5001 - depth)) for depth in range(5001)
    ]


def test_median_insertion_balances_siblings():
    tree = TernaryTree([[id_] for id_ in range(1023)])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert height == 10
    assert [tree.ids[end] for end in tree.ends] == sorted(median_order(1023))
