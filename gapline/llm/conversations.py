"""Build a prefix trie of conversations to find shared prefixes and the tokens saved by sharing them.

Conversations are sorted by their turns and range-partitioned into shards of bounded size. Each shard
dictionary-encodes its turns, builds a ternary search tree, and aggregates every subtree in one traversal.

Only nodes on the path of a shard's first or last conversation can span shards. These boundary nodes are
merged in a second pass; all other nodes are already final. Skewed data, such as a common first turn or a
heavily duplicated conversation, simply spans many shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapline.llm.chunks import batch_by_size
from gapline.llm.frames import limit_arrow_batch_bytes, saved
from gapline.llm.ternary_tree import ROOT, TernaryTree
from gapline.operators.joins import broadcast_if_small

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, "ends_sha256")

_DIGEST_BYTES = 16
_NODES_PER_BATCH = 10_000
_NODE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in (
            "conv_id",
            "depth",
            "parent_conv_id",
            *_COUNT_COLUMNS,
            "n_words",
            "shard",
        )
    ]
    + [
        ("ends_sha256", pa.string()),
        ("ends", pa.string()),
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
    ]
)


def build_turn_paths(turns: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into one row per conversation with its ordered ``path``.

    Each path element holds a 128-bit ``digest`` of the turn's role and text, and ``n_words``, its word count
    when split on ASCII whitespace. Turns are ordered by ``turn`` (NULLs first), with ties broken by role and
    then text. Duplicate rows count as separate turns. A NULL role or text is treated as empty, and rows with a
    NULL ``conv_id`` are dropped.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", role, text).dropna(
        subset="conv_id"
    )
    digest = F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    step = F.struct(
        F.unhex(F.left(digest, F.lit(2 * _DIGEST_BYTES))).alias("digest"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("long")
        .alias("n_words"),
    )
    position = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    )
    numbered = rows.select(
        "conv_id",
        F.struct(position.alias("position"), step.alias("step")).alias("placed"),
    )
    return numbered.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("placed"))["step"].alias("path")
    )


def prefix_trie(paths: DataFrame, shard_turns: int = 100_000) -> DataFrame:
    """Return one row per distinct conversation prefix, including the empty prefix at ``depth`` 0.

    ``paths`` has the schema returned by ``build_turn_paths``. A node's members are the conversations that
    start with its prefix.

    - ``conv_id`` is the smallest member id; ``(conv_id, depth)`` is the key. ``parent_conv_id`` is NULL for the root.
    - ``n_convs``, ``n_children`` and ``n_leaves`` count the node's members, children and subtree leaves.
    - ``saved_tokens`` is the sum of ``n_words * (n_convs - 1)`` over the subtree.
    - ``ends_sha256`` hashes the ascending, comma-separated ids of the conversations that end at the node.

    Conversations with an empty or NULL path end at the root, and those with a NULL id are dropped. If there are
    no conversations, the result is empty, with no root row. Each task holds about ``shard_turns`` turns in memory
    at a time, or a single conversation if that is longer.
    """
    limit_arrow_batch_bytes(paths.sparkSession)
    path = F.coalesce("path", F.array())
    digests = F.unhex(
        F.array_join(F.transform(path, lambda step: F.hex(step.digest)), "")
    )
    flat = paths.select(
        digests.alias("digests"),
        F.col("conv_id").cast("long"),
        path["n_words"].alias("n_words"),
    )
    flat = saved(flat.dropna(subset="conv_id"))
    ordered = flat.repartitionByRange("digests", "conv_id").sortWithinPartitions(
        "digests", "conv_id"
    )
    ranked = ordered.withColumn("rank", F.monotonically_increasing_id())
    nodes = saved(
        ranked.mapInArrow(
            partial(_build_partition_nodes, shard_turns),
            from_arrow_schema(_NODE_SCHEMA),
        )
    )

    partial_nodes = _remove_shard_overlap(
        nodes.where(F.col("key").isNotNull())
    ).repartition("key")
    boundary = saved(
        partial_nodes.sortWithinPartitions("key", "shard").mapInArrow(
            _merge_partial_nodes, nodes.schema
        )
    )
    parents = broadcast_if_small(
        boundary.select(
            F.col("key").alias("parent_key"), F.col("conv_id").alias("parent")
        )
    )

    all_nodes = nodes.where(F.col("key").isNull()).unionByName(boundary)
    has_boundary_parent = F.col("parent_key").isNotNull()
    resolved = (
        all_nodes.where(has_boundary_parent)
        .join(parents, "parent_key")
        .withColumn("parent_conv_id", F.col("parent"))
    )
    return (
        all_nodes.where(~has_boundary_parent)
        .select(*NODE_COLUMNS)
        .unionByName(resolved.select(*NODE_COLUMNS))
    )


class _Conversation(NamedTuple):
    """A conversation's turns, with a ``rank`` that increases monotonically in the global sort order."""

    digests: bytes
    conv_id: int
    n_words: list[int]
    rank: int


@dataclass
class _Node:
    """A trie node with shard-local aggregates. Only boundary nodes have a ``key`` and retain their ``ends``."""

    shard: int
    n_words: int
    depth: int = 0
    conv_id: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: str = ""
    ends_sha256: str | None = None
    key: bytes | None = None
    parent_key: bytes | None = None

    def add(self, other: _Node) -> None:
        """Merge in the members, leaves and saved tokens of a child, or of the same node from another shard."""
        self.conv_id = (
            other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        )
        self.n_convs += other.n_convs
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens

    def close(self) -> None:
        """Add the node's own contribution to its aggregates. Call after all children have been added."""
        self.n_leaves += self.n_children == 0
        self.saved_tokens += (self.n_convs - 1) * self.n_words


def _build_partition_nodes(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    conversations = (
        _Conversation(**row) for batch in batches for row in batch.to_pylist()
    )
    shards = batch_by_size(
        conversations, lambda conversation: len(conversation.n_words) + 1, shard_turns
    )
    return _to_batches(node for shard in shards for node in _build_shard_nodes(shard))


def _build_shard_nodes(conversations: list[_Conversation]) -> list[_Node]:
    """Build the trie nodes for one shard of sorted conversations, independently of other shards."""
    path_groups = [
        list(group) for _, group in groupby(conversations, attrgetter("digests"))
    ]
    paths = [_split(group[0].digests) for group in path_groups]
    n_words = {
        digest: n
        for path, group in zip(paths, path_groups)
        for digest, n in zip(path, group[0].n_words)
    }
    dictionary = sorted(n_words)
    digest_to_id = {digest: turn_id for turn_id, digest in enumerate(dictionary)}
    tree = TernaryTree([[digest_to_id[digest] for digest in path] for path in paths])

    nodes = [
        _Node(
            conversations[0].rank,
            0 if turn_id is None else n_words[dictionary[turn_id]],
        )
        for turn_id in tree.ids
    ]
    for end, group in zip(tree.ends, path_groups):
        nodes[end].conv_id, nodes[end].n_convs = group[0].conv_id, len(group)
        nodes[end].ends = ",".join(str(conversation.conv_id) for conversation in group)

    edges = list(tree.descend())
    boundary_ids = {tree.ends[0], tree.ends[-1]}
    for child, parent in reversed(edges):
        nodes[child].close()
        nodes[parent].add(nodes[child])
        nodes[parent].n_children += 1
        if child in boundary_ids:
            boundary_ids.add(parent)
    nodes[ROOT].close()
    nodes[ROOT].key = b""

    for child, parent in edges:
        node, parent_node = nodes[child], nodes[parent]
        node.depth, node.parent_conv_id, node.parent_key = (
            parent_node.depth + 1,
            parent_node.conv_id,
            parent_node.key,
        )
        if child in boundary_ids:
            node.key = hashlib.sha256(
                parent_node.key + dictionary[tree.ids[child]]
            ).digest()
        else:
            node.ends, node.ends_sha256 = (
                "",
                hashlib.sha256(node.ends.encode()).hexdigest(),
            )
    return nodes


def _split(digests: bytes) -> list[bytes]:
    return [
        digests[start : start + _DIGEST_BYTES]
        for start in range(0, len(digests), _DIGEST_BYTES)
    ]


def _remove_shard_overlap(partial_nodes: DataFrame) -> DataFrame:
    """Adjust the per-shard counts of boundary nodes so that they sum to the correct totals.

    Nodes that continue into a later shard form a single path from the root. The later shard double-counts them
    as children, as a leaf (or the subtree that extends it), and as the one copy excluded from ``saved_tokens``.
    """
    in_later_shard = F.col("goes_on")
    bottom_up_window = Window.partitionBy("shard", in_later_shard).orderBy(
        F.desc("depth")
    )
    deltas = {
        "n_children": -(F.count("*").over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -(F.min("n_children").over(bottom_up_window) == 0).cast("long"),
        "saved_tokens": F.sum("n_words").over(bottom_up_window),
    }
    flagged = partial_nodes.withColumn(
        "goes_on", F.col("shard") < F.max("shard").over(Window.partitionBy("key"))
    )
    corrected = {
        name: F.col(name) + F.when(in_later_shard, delta).otherwise(0)
        for name, delta in deltas.items()
    }
    return flagged.withColumns(corrected).drop("goes_on")


def _merge_partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial nodes, which must be sorted by key and shard. The ids in ``ends`` are hashed incrementally."""

    def merge_group(partial_nodes: Iterator[_Node]) -> _Node:
        node = next(partial_nodes)
        digest = hashlib.sha256(node.ends.encode())
        separator = "," if node.ends else ""
        for partial_node in partial_nodes:
            node.add(partial_node)
            node.n_children += partial_node.n_children
            if partial_node.ends:
                digest.update((separator + partial_node.ends).encode())
                separator = ","
        node.ends, node.ends_sha256 = "", digest.hexdigest()
        return node

    partial_nodes = (_Node(**row) for batch in batches for row in batch.to_pylist())
    return _to_batches(
        merge_group(group) for _, group in groupby(partial_nodes, attrgetter("key"))
    )


def _to_batches(nodes: Iterator[_Node]) -> Iterator[pa.RecordBatch]:
    for rows in batch_by_size(map(vars, nodes), lambda _: 1, _NODES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, _NODE_SCHEMA)
