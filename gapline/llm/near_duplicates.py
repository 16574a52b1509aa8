"""Near-duplicate detection using locality-sensitive hashing (LSH) on min-max hash signatures.

Two documents share an edge if the Jaccard similarity of their word shingles meets a threshold, and each group
is a connected component. Documents with identical shingle sets collapse into one node. Nodes with a matching
signature band share a bucket, and every edge is verified against the full shingle sets.

A skewed bucket can hold much of the corpus, so its pairs are never materialized. Connected components only
need edges between nodes that are not yet connected, and two passes find all of those:

1. Compare each node with a single pivot: the most frequent minimum node across its buckets. This takes
   linear time and connects most of each near-duplicate group.
2. Partition buckets that still span multiple components into tiles, each pairing a block of nodes outside the
   largest component with a block of all members. Signatures determine which nodes need their text joined in,
   and each tile emits only edges that connect two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gapline.llm.components import find_connected_components
from gapline.llm.frames import (
    DOC_KEY,
    doc_key,
    pack_rows,
    make_batch_udf,
    make_row_udf,
    saved,
    unpack_rows,
    utf8,
)
from gapline.llm.minmax_hash import MinMaxHasher, shingle_set
from gapline.operators.joins import broadcast_if_small

# Target load per block. A node's load is its shingle count plus a fixed overhead for its signature.
_BLOCK_LOAD = 2**20
_NODE_LOAD = 2**10
_TILE_KEY = ["bucket", "stray_block", "member_block"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    hasher: MinMaxHasher = MinMaxHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the minimum id in its group) and ``kept``.

    ``kept`` is true if the row's id equals its ``component_id``. A text that is NULL or has no words has no
    shingles and no edges. Rows are matched on text only, so duplicate rows get the same result, while sharing
    an id does not put rows in the same group. ``component_id`` is NULL only if every id in the group is NULL.
    Empty input returns an empty DataFrame.
    """
    grouped = _assign_groups(docs, shingle_words, hasher, id_col, text_col)
    return grouped.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    hasher: MinMaxHasher = MinMaxHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row, with the minimum id, per group from ``find_near_duplicate_groups``."""
    min_id_rows = _assign_groups(docs, shingle_words, hasher, id_col, text_col).filter(
        "kept"
    )
    min_key = F.min(F.struct(*DOC_KEY, "count")).alias("first")
    canonical_keys = saved(
        min_id_rows.groupBy("root", *DOC_KEY)
        .count()
        .groupBy("root")
        .agg(min_key)
        .select("first.*")
    )
    rows = pack_rows(docs, id_col, text_col)
    is_duplicate = F.col("count") > 1
    # A shuffle hash join avoids sorting the texts. Only exact duplicate rows need an aggregation to deduplicate.
    deduplicated = rows.join(
        canonical_keys.filter(~is_duplicate).hint("shuffle_hash"), DOC_KEY, "left_semi"
    )
    if not canonical_keys.filter(is_duplicate).isEmpty():
        duplicates = rows.join(
            broadcast_if_small(canonical_keys.filter(is_duplicate)),
            DOC_KEY,
            "left_semi",
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(DOC_KEY))
    return unpack_rows(deduplicated)


def _assign_groups(
    docs: DataFrame,
    shingle_words: int,
    hasher: MinMaxHasher,
    id_col: str,
    text_col: str,
) -> DataFrame:
    texts = docs.select(
        *doc_key(id_col, text_col),
        F.col(id_col).alias("id"),
        utf8(text_col).alias("text"),
    )
    sketches = saved(_compute_sketches(texts, shingle_words, hasher))
    first_values = (
        F.first(name).alias(name) for name in (*DOC_KEY, "n_shingles", "signature")
    )
    distinct_sets = sketches.groupBy("set_hash").agg(
        F.min("id").alias("least_id"), *first_values
    )
    nodes = saved(distinct_sets.withColumn("node", F.monotonically_increasing_id()))

    labelled = _with_root(
        nodes.select("set_hash", "least_id", "node"),
        _cluster_nodes(nodes, texts, shingle_words, hasher),
    )
    component_ids = saved(
        labelled.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    groups = saved(
        labelled.join(component_ids, "root").select("set_hash", "root", "component_id")
    )
    return sketches.join(groups, "set_hash").withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, hasher: MinMaxHasher
) -> DataFrame:
    """Compute the size, hash and signature of each row's shingle set.

    Empty sets use the document key as their hash so that they are not grouped together.
    """

    def compute_sketch(text: bytes) -> tuple[int, bytes | None, bytes | None]:
        shingles = shingle_set(text, shingle_words)
        if not len(shingles):
            return 0, None, None
        return len(shingles), xxh3_128_digest(shingles), hasher.signature(shingles)

    sketch = make_row_udf(
        texts.sparkSession,
        compute_sketch,
        "n_shingles long, set_hash binary, signature binary",
    )("text")
    rows = texts.select(*DOC_KEY, "id", sketch.alias("sketch")).select(
        *DOC_KEY, "id", "sketch.*"
    )
    return rows.withColumn(
        "set_hash", F.coalesce("set_hash", F.concat_ws(":", *DOC_KEY).cast("binary"))
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, hasher: MinMaxHasher
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a node with a smaller id."""
    members = _assign_lsh_buckets(nodes, hasher)
    pivots = saved(
        members.groupBy("node").agg(F.mode("pivot", deterministic=True).alias("other"))
    )
    candidate_nodes = nodes.select("node", *DOC_KEY).join(pivots, "node", "left_semi")
    node_texts = saved(
        texts.join(candidate_nodes, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("node", "text")
    )
    roots = find_connected_components(
        _verify_pairs(
            pivots.filter(F.col("node") != F.col("other")),
            node_texts,
            shingle_words,
            hasher,
        )
    )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return _filter_candidate_rows(tile, hasher)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, shingle_words, hasher)

    tiles = _tiles(members, _with_root(nodes.join(pivots, "node", "left_semi"), roots))
    candidates = saved(
        tiles.groupBy(*_TILE_KEY).applyInArrow(
            filter_candidates, tiles.schema.toNullable()
        )
    )
    edges = (
        candidates.join(node_texts, "node")
        .groupBy(*_TILE_KEY)
        .applyInArrow(find_edges, "node long, other long")
    )
    return find_connected_components(
        saved(edges).unionByName(roots.withColumnRenamed("root", "other"))
    )


def _assign_lsh_buckets(nodes: DataFrame, hasher: MinMaxHasher) -> DataFrame:
    """Return each ``node`` of each non-singleton ``bucket``, with its ``band`` and the minimum node as ``pivot``."""
    bands = nodes.filter(F.col("n_shingles") > 0).withColumn(
        "band", F.explode(F.lit(list(range(hasher.n_bands))))
    )
    band_values = F.substring(
        "signature", F.col("band") * hasher.band_size + 1, hasher.band_size
    )
    members = bands.select(
        F.xxhash64("band", band_values).alias("bucket"), "band", "node"
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return saved(
        members.join(saved(buckets.filter(F.col("size") > 1).drop("size")), "bucket")
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Partition buckets that span multiple components into tiles.

    ``is_stray`` marks nodes outside their bucket's largest component. Each tile pairs one block of those nodes
    (the query side, flagged ``asks``) with one block of all members (the candidate side, flagged ``answers``).
    A node on both sides of a tile has a single row.
    """
    nodes = saved(nodes.select("node", "root", "n_shingles", "signature"))
    labelled = saved(members.drop("pivot").join(nodes.drop("signature"), "node"))
    component_loads = labelled.groupBy("bucket", "root").agg(
        F.sum(F.col("n_shingles") + _NODE_LOAD).alias("load")
    )
    largest_component = F.max(F.struct("load", "root"))
    buckets = component_loads.groupBy("bucket").agg(
        largest_component["root"].alias("main_root"),
        F.ceil(F.sum("load") / _BLOCK_LOAD).alias("member_blocks"),
        F.ceil((F.sum("load") - largest_component["load"]) / _BLOCK_LOAD).alias(
            "stray_blocks"
        ),
    )
    unresolved = labelled.join(
        saved(buckets.filter(F.col("stray_blocks") > 0)), "bucket"
    )

    def assign_block(n_blocks_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(n_blocks_col))

    def list_blocks(n_blocks_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)

    def make_tile(query_block: Column, member_block: Column) -> Column:
        return F.struct(
            query_block.alias("stray_block"), member_block.alias("member_block")
        )

    outside_largest = F.col("root") != F.col("main_root")
    member_tiles = F.transform(
        list_blocks("stray_blocks"),
        lambda block: make_tile(block, assign_block("member_blocks")),
    )
    query_tiles = F.transform(
        list_blocks("member_blocks"),
        lambda block: make_tile(assign_block("stray_blocks"), block),
    )
    tile_keys = F.inline(
        F.when(outside_largest, F.array_union(member_tiles, query_tiles)).otherwise(
            member_tiles
        )
    )
    tiled = unresolved.join(nodes.select("node", "signature"), "node").select(
        "*", tile_keys
    )
    role_flags = (
        outside_largest.alias("is_stray"),
        (
            outside_largest & (F.col("stray_block") == assign_block("stray_blocks"))
        ).alias("asks"),
        (F.col("member_block") == assign_block("member_blocks")).alias("answers"),
    )
    return tiled.select(
        *_TILE_KEY, "band", "node", "root", "n_shingles", "signature", *role_flags
    )


def _find_candidate_pairs(
    tile: pa.Table, hasher: MinMaxHasher
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query row's index with its candidates in other components, by descending signature similarity.

    Each pair is assigned to its first matching band, so it appears in only one tile.
    """
    node, root, size, outside_largest = (
        tile[name].to_numpy() for name in ("node", "root", "n_shingles", "is_stray")
    )
    is_query = tile["asks"].to_numpy()
    is_candidate = tile["answers"].to_numpy()
    band = tile["band"][0].as_py()
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint8
    ).reshape(len(tile), -1)
    for i in np.flatnonzero(is_query):
        size_mask = np.minimum(size, size[i]) + 1 > hasher.threshold * np.maximum(
            size, size[i]
        )
        candidates = np.flatnonzero(
            is_candidate
            & (root != root[i])
            & (~outside_largest | (node < node[i]))
            & size_mask
        )
        is_equal = signatures[candidates] == signatures[i]
        agreement = is_equal.view(np.uint8).sum(axis=1, dtype=np.int32)
        if len(matches := np.flatnonzero(agreement >= hasher.min_agreement)):
            earlier_bands = is_equal[matches, : band * hasher.band_size].reshape(
                len(matches), band, hasher.band_size
            )
            if len(matches := matches[~earlier_bands.all(axis=2).any(axis=1)]):
                yield i, candidates[matches[np.argsort(-agreement[matches])]]


def _filter_candidate_rows(tile: pa.Table, hasher: MinMaxHasher) -> pa.Table:
    """Filter a tile to the rows that appear in at least one candidate pair."""
    is_paired = np.zeros(len(tile), bool)
    for i, candidates in _find_candidate_pairs(tile, hasher):
        is_paired[i] = is_paired[candidates] = True
    return tile.filter(is_paired)


def _find_spanning_edges(
    tile: pa.Table, shingle_words: int, hasher: MinMaxHasher
) -> pa.Table:
    """Verify a tile's candidate pairs against their full shingle sets, skipping pairs that are already connected."""
    shingle_sets = [
        shingle_set(text, shingle_words) for text in tile["text"].to_pylist()
    ]
    root, edges = tile["root"].to_numpy().copy(), []
    for i, candidates in _find_candidate_pairs(tile, hasher):
        for j in candidates:
            if root[i] != root[j] and hasher.are_similar(
                shingle_sets[i], shingle_sets[j]
            ):
                edges.append((root[i], root[j]))
                root[root == max(edges[-1])] = min(edges[-1])
    return pa.table(
        dict(zip(("node", "other"), np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, shingle_words: int, hasher: MinMaxHasher
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""

    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = cache(partial(shingle_set, n_words=shingle_words))
        shingle_sets = (
            map(get_shingles, side.to_pylist()) for side in (left_texts, right_texts)
        )
        return pa.array(list(map(hasher.are_similar, *shingle_sets)), pa.bool_())

    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    is_match = make_batch_udf(pairs.sparkSession, are_similar, "boolean")(
        "text", "other_text"
    )
    return saved(text_pairs.filter(is_match).select("node", "other"))
