"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard is the set of documents that share a hash prefix. Starting from one shard with an empty prefix,
a shard is split on the next bit only if it exceeds the byte limit. A directory maps longer prefixes
(slots) to shards. When the corpus grows, shards that remain within the limit keep their documents.

The directory is stored as a regular table. It is built from byte counts per slot, and another level is
added only for slots that still exceed the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.llm.frames import saved, get_shuffle_partitions, unpack_rows, utf8
from gapline.operators.joins import broadcast_if_small

DEFAULT_SHARD_BYTES = 16 * 2**20

_HASH_BITS = 62
# A directory level has 2 ** _SPARE_BITS times the slots that uniformly distributed data would need.
_SPARE_BITS = 2


def assign_shards(
    docs: DataFrame,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_bytes`` (the UTF-8 size of the text) and ``shard`` ("h" followed by the hash prefix bits).

    A shard holds at most ``max_bytes`` of text, except that a single document over the limit gets a shard
    of its own. The hash covers id and text, including NULLs, and NULL text counts as zero bytes. Duplicate
    rows stay in the same shard if they fit, and are otherwise salted and distributed like distinct documents.
    Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("A shard must hold at least one byte")
    rows = docs.select(
        F.struct("*").alias("row"),
        _hash(F.col(id_col), F.col(text_col)).alias("hash"),
        F.length(utf8(text_col)).cast("long").alias("n_bytes"),
    )
    sizes = saved(_aggregate_sizes_by_hash(rows))
    needs_salting = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
    if not sizes.filter(needs_salting).isEmpty():
        skewed_hashes = broadcast_if_small(sizes.filter(needs_salting).select("hash"))
        skewed_rows = rows.join(skewed_hashes, "hash", "left_semi")
        salted_rows = saved(
            skewed_rows.withColumn(
                "hash", _hash(F.col("hash"), F.monotonically_increasing_id())
            )
        )
        rows = rows.join(skewed_hashes, "hash", "left_anti").unionByName(salted_rows)
        sizes = sizes.filter(~needs_salting).unionByName(
            _aggregate_sizes_by_hash(salted_rows)
        )

    rows = rows.withColumn("depth", F.lit(None).cast("int"))
    for bits, slots in _build_shard_directory(sizes, max_bytes):
        rows = rows.withColumn("slot", _hash_prefix(bits)).join(
            broadcast_if_small(slots), "slot", "left"
        )
        rows = rows.withColumn("depth", F.coalesce("depth", "local_depth")).drop(
            "local_depth"
        )
    prefix = F.substring(F.lpad(F.bin("hash"), _HASH_BITS, "0"), 1, F.col("depth"))
    return unpack_rows(
        rows, n_bytes=F.col("n_bytes"), shard=F.concat(F.lit("h"), prefix)
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = DEFAULT_SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard, sorted by id, to a new ``output_dir`` and return the written data."""
    sharded = assign_shards(docs, max_bytes, id_col, text_col)
    # Partition by equal hash prefix ranges to roughly balance bytes per task. Hashing shard names would cause skew.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    range_start = F.conv(F.rpad(F.substring("shard", 2, 32), 32, "0"), 2, 10).cast(
        "long"
    )
    repartitioned = sharded.repartitionById(
        n_partitions, F.shiftright(range_start * n_partitions, 32).cast("int")
    )
    repartitioned.sortWithinPartitions("shard", id_col).write.partitionBy(
        "shard"
    ).parquet(output_dir)
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _build_shard_directory(
    sizes: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Return each directory level as its prefix length in bits and its slots with their shard's ``local_depth``."""
    levels, prev_bits = [], 0
    max_slot_bytes = sizes.agg(F.sum("n_bytes")).first()[0]
    while max_slot_bytes is not None:
        bits = min(
            _HASH_BITS,
            prev_bits
            + (max_slot_bytes // max_bytes).bit_length()
            + _SPARE_BITS * (1 + len(levels)),
        )
        slots = saved(_split(sizes, prev_bits, bits, max_bytes))
        levels.append(
            (
                bits,
                slots.filter(F.col("local_depth").isNotNull()).select(
                    "slot", "local_depth"
                ),
            )
        )
        oversized_slots = slots.filter(F.col("local_depth").isNull())
        sizes = sizes.withColumn("slot", _hash_prefix(bits)).join(
            oversized_slots.select("slot"), "slot", "left_semi"
        )
        prev_bits = bits
        max_slot_bytes = oversized_slots.agg(F.max("n_bytes")).first()[0]
    return levels


def _split(sizes: DataFrame, from_bits: int, to_bits: int, max_bytes: int) -> DataFrame:
    """Return each non-empty slot of ``to_bits`` bits with the minimum depth at which its bucket needs no split."""
    sum_aggs = F.sum("n_bytes").alias("n_bytes"), F.sum("n_hashes").alias("n_hashes")
    slots = (
        sizes.withColumns({"slot": _hash_prefix(to_bits), "n_hashes": F.lit(1)})
        .groupBy("slot")
        .agg(*sum_aggs)
    )
    prefixes = slots.withColumn(
        "depth", F.explode(F.sequence(F.lit(from_bits), F.lit(to_bits)))
    )
    prefixes = prefixes.withColumn(
        "bucket", F.call_function("shiftright", F.col("slot"), to_bits - F.col("depth"))
    )
    buckets = prefixes.groupBy("depth", "bucket").agg(*sum_aggs)
    valid_buckets = buckets.filter(
        (F.col("n_bytes") <= max_bytes) | (F.col("n_hashes") == 1)
    )
    valid_prefixes = prefixes.join(valid_buckets, ["depth", "bucket"], "left_semi")
    return slots.join(
        valid_prefixes.groupBy("slot").agg(F.min("depth").alias("local_depth")),
        "slot",
        "left",
    )


def _aggregate_sizes_by_hash(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")
    )


def _hash(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _HASH_BITS)


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - bits)
