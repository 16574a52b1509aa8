"""Detect benchmark contamination in documents using only DataFrame functions.

Documents are scanned with sliding windows that have the same word count as a benchmark item. Each window's
SimHash is looked up in a multi-index of item fingerprints, which returns every item of that length within a
Hamming radius. Candidates are then verified with the exact weighted Jaccard similarity of the two bags of word
shingles. Shingles are IDF-weighted, so those absent from the benchmark get the highest weight.

Two similarity bounds prune the search, even for a large benchmark. First, a high fraction of a window's shingles
must occur in the benchmark, which a Bloom filter checks during the scan. Second, the window must contain one of
the item's rarest shingles (prefix filtering), so it only probes the index buckets that those shingles map to.
Each bucket (the ``shelf`` column) holds a few dozen items. The result is the same as an all-pairs comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapline.llm.frames import DOC_KEY, doc_key, pack_rows, saved, spread, unpack_rows
from gapline.llm.simhash import PackedCounterLayout, HammingBlocks
from gapline.operators.bloom import BloomFilter
from gapline.operators.joins import broadcast_if_small
from gapline.operators.reshape import create_small_dataframe, union_by_name

# Long candidate spans are split into tiles, each covering about this many window start positions.
_TILE_WORDS = 128
_TILE_KEY = [*DOC_KEY, "first_word"]
_WINDOW_KEY = [*_TILE_KEY, "offset", "n_words"]
_ROUNDING_TOLERANCE = 1e-6
_ITEMS_PER_BUCKET = 64
# Above this many items, the index is prefiltered to the slots that some window probes. This never drops a match.
_SMALL_BENCHMARK_ITEMS = 800

# Scripts written without spaces between words: Thai to Myanmar, Khmer, kana and CJK ideographs.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: a Hamming distance of at most ``radius`` and a similarity of at least ``min_similarity``.

    Words are lowercased runs of letters and digits, so matching ignores case and punctuation. In scripts without
    spaces, each letter is a word. An item shorter than a shingle is treated as a single shingle. An exact copy has
    distance 0 and similarity 1. Changing two words out of 40 gives a distance of about 6 and similarity 0.73.
    """

    shingle_words: int = 3
    min_similarity: float = 0.6
    radius: int = 14
    n_blocks: int = 5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best-matching window for each document and each ``benchmark`` item (item_id, text) it contains.

    The output has both ids, ``start_word`` (zero-based), ``n_words``, ``distance`` and ``similarity``. Ties on
    similarity go to the earliest window. Texts and items that are NULL or contain no words never match, and the
    result is empty if either input is empty. Ids may be NULL or non-unique: rows are identified and
    deduplicated by id and text together.
    """
    matches = _find_matches(docs, benchmark, config, id_col, text_col)
    return matches.select(
        F.col("id").alias(id_col),
        "item_id",
        "start_word",
        "n_words",
        "distance",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the remaining rows unchanged."""
    contaminated = (
        _find_matches(docs, benchmark, config, id_col, text_col)
        .select(*DOC_KEY)
        .distinct()
    )
    return unpack_rows(
        pack_rows(docs, id_col, text_col).join(
            broadcast_if_small(contaminated), DOC_KEY, "left_anti"
        )
    )


def split_words(text: Column) -> Column:
    """Tokenize text into an array of lowercase words."""
    # The first range is a fast path: most characters fail it and skip the per-script checks.
    spaced = F.regexp_replace(
        F.lower(text), rf"[\u0E00-\x{{3FFFF}}&&{_UNSPACED_SCRIPT_PATTERN}]", " $0 "
    )
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    items = benchmark.select(
        "item_id", split_words(F.col("text")).alias("words")
    ).distinct()
    items = items.withColumns(
        {"item": F.xxhash64("item_id", "words"), "n_words": F.size("words")}
    )
    items = saved(items.filter(F.col("n_words") > 0))
    length_counts = dict(items.groupBy("n_words").count().collect()) or {
        config.shingle_words: 0
    }
    texts = docs.select(
        *doc_key(id_col, text_col),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
    )

    def match_shingle_size(size: int) -> DataFrame:
        counts = {
            length: n
            for length, n in length_counts.items()
            if min(length, config.shingle_words) == size
        }
        return _find_similar_windows(
            texts,
            _bucket_items(items, counts),
            counts,
            replace(config, shingle_words=size),
        )

    similar = union_by_name(
        map(
            match_shingle_size,
            {min(length, config.shingle_words) for length in length_counts},
        )
    )

    match_cols = ("start_word", "n_words", "distance", "similarity")
    best_match = F.max_by(
        F.struct("id", *match_cols), F.struct("similarity", -F.col("start_word"))
    )
    matches = (
        similar.groupBy(*DOC_KEY, "item")
        .agg(best_match.alias("best"))
        .select(*DOC_KEY, "item", "best.*")
    )
    return matches.join(items.select("item", "item_id"), "item")


def _bucket_items(items: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Keep items whose length is in ``length_counts`` and hash them into per-length buckets (``shelf``)."""
    rows = [
        (length, math.ceil(n / _ITEMS_PER_BUCKET))
        for length, n in length_counts.items()
    ]
    bucket_counts = F.broadcast(
        create_small_dataframe(items.sparkSession, rows, "n_words int, n_shelves long")
    )
    return items.join(bucket_counts, "n_words").withColumn(
        "shelf", F.pmod("item", "n_shelves")
    )


def _find_similar_windows(
    texts: DataFrame,
    items: DataFrame,
    length_counts: dict[int, int],
    config: MatchConfig,
) -> DataFrame:
    """Return every window that matches one of ``items``. ``length_counts`` maps each length to its item count."""
    n_items = sum(length_counts.values())
    min_words = min(length_counts)
    max_words = max(length_counts)
    keys = ["item", "n_words", "shelf"]
    bags = saved(
        _explode_shingles(items, keys, config)
        .groupBy(*keys, "shingle")
        .agg(F.count("*").alias("in_item"))
    )
    weights = broadcast_if_small(
        bags.groupBy("shingle").agg(_idf_weight(n_items, F.count("*")).alias("weight"))
    )

    tiles = saved(
        _tiles(
            texts,
            BloomFilter.of(weights.select("shingle")),
            min_words,
            max_words,
            config,
        )
    )
    lookups = (
        _explode_shingles(tiles, _TILE_KEY, config)
        .join(_build_shingle_index(bags, weights, config), "shingle")
        .drop("shingle")
    )
    tile_buckets = saved(tiles.join(lookups.drop("position").distinct(), _TILE_KEY))
    block_matches = _find_block_matches(
        tile_buckets, items, PackedCounterLayout(_TILE_WORDS + 2 * max_words), config
    )
    candidates = saved(
        block_matches.filter(F.col("distance") <= config.radius).distinct()
    )
    return _verify_candidates(
        candidates,
        tiles,
        bags.drop("n_words", "shelf"),
        weights,
        _idf_weight(n_items, F.lit(0)),
        config,
    )


def _build_shingle_index(
    bags: DataFrame, weights: DataFrame, config: MatchConfig
) -> DataFrame:
    """Build an inverted index from ``shingle`` to item buckets for prefix filtering.

    Only each item's rarest shingles are indexed: enough that the rest cannot reach the similarity threshold alone.
    """
    tf_idf = F.col("weight") * F.col("in_item")
    weight_order = Window.partitionBy("item").orderBy("weight", "shingle")
    threshold = (config.min_similarity - _ROUNDING_TOLERANCE) * F.sum(tf_idf).over(
        Window.partitionBy("item")
    )
    ranked = bags.join(weights, "shingle").withColumn(
        "is_rare", F.sum(tf_idf).over(weight_order) >= threshold
    )
    return broadcast_if_small(
        ranked.filter("is_rare").select("shingle", "n_words", "shelf").distinct()
    )


def _idf_weight(n_items: int, doc_freq: Column) -> Column:
    """Return a shingle's IDF over the items, scaled to an integer so that sums are exact in any order."""
    return F.round(1000 * F.log1p((n_items + 1) / (doc_freq + 1))).cast("long")


def _explode_shingles(
    df: DataFrame, keep_cols: list[str], config: MatchConfig
) -> DataFrame:
    """Explode the ``words`` array into one row per shingle, with its start ``position`` and ``shingle`` hash."""
    count = F.greatest(F.size("words") - config.shingle_words + 1, F.lit(0))
    shifted = (
        F.slice("words", offset + 1, count).alias(f"word{offset}")
        for offset in range(config.shingle_words)
    )
    ngrams = df.select(
        *keep_cols, F.posexplode(F.arrays_zip(*shifted)).alias("position", "run")
    )
    return ngrams.select(*keep_cols, "position", F.xxhash64("run").alias("shingle"))


def _tiles(
    texts: DataFrame,
    bloom: BloomFilter,
    min_words: int,
    max_words: int,
    config: MatchConfig,
) -> DataFrame:
    """Return the text spans where a matching window can start, as ``first_word``, ``n_starts`` and ``words``.

    Each document's Bloom filter hits are numbered in order and given the balance
    ``number - min_similarity * position``. A window from hit a to hit b can match only if b's balance is at most
    ``1 - min_similarity`` below a's, and it contains at least as many hits as the shortest item requires.
    """
    threshold = config.min_similarity
    position = F.col("position")
    min_hits = max(
        1,
        math.ceil(
            threshold * (min_words - config.shingle_words + 1) - _ROUNDING_TOLERANCE
        ),
    )
    shingles = _explode_shingles(
        texts.select(*DOC_KEY, split_words(F.col("text")).alias("words")),
        DOC_KEY,
        config,
    )
    hits = _group_positions_by_document(shingles.filter(bloom.might_contain("shingle")))

    position_desc = Window.partitionBy(*DOC_KEY).orderBy(position.desc())
    hits = hits.withColumn(
        "balance", -F.row_number().over(position_desc) - threshold * position
    )
    max_end_balance = F.max("balance").over(
        position_desc.rowsBetween(Window.unboundedPreceding, 1 - min_hits)
    )
    after_previous_hit = F.lead("position", 1, -1).over(position_desc) + 1
    start_candidates = hits.select(
        *DOC_KEY,
        "position",
        F.greatest(
            after_previous_hit, position - math.ceil((1 - threshold) * max_words)
        ).alias("earliest"),
        (
            max_end_balance >= F.col("balance") - (1 - threshold) - _ROUNDING_TOLERANCE
        ).alias("can_open"),
    ).filter("can_open")

    first_word = F.min("earliest")
    n_starts = F.max("position") - F.min("earliest") + 1
    spans = start_candidates.groupBy(*DOC_KEY, F.floor(position / _TILE_WORDS)).agg(
        F.struct(first_word.alias("first_word"), n_starts.alias("n_starts")).alias(
            "span"
        )
    )
    doc_spans = broadcast_if_small(
        spans.groupBy(*DOC_KEY).agg(F.collect_list("span").alias("spans"))
    )
    candidates = (
        texts.join(doc_spans, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .withColumn("words", split_words(F.col("text")))
    )

    def with_words(span: Column) -> Column:
        n_words = F.least(
            span.n_starts + max_words - 1, F.size("words") - span.first_word
        )
        return span.withField("words", F.slice("words", span.first_word + 1, n_words))

    return candidates.select(*DOC_KEY, "id", F.inline(F.transform("spans", with_words)))


def _group_positions_by_document(positions: DataFrame) -> DataFrame:
    """Deduplicate positions and repartition them by document, shuffling them as 64-bit masks."""
    position, bit = F.col("position"), F.col("bit")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), position % 64)
    masks = positions.groupBy(*DOC_KEY, (position - position % 64).alias("base")).agg(
        F.bit_or(bit_mask).alias("mask")
    )
    bits = spread(masks, *DOC_KEY).withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    return bits.filter(F.getbit("mask", bit) == 1).select(
        *DOC_KEY, (F.col("base") + bit).alias("position")
    )


def _find_block_matches(
    tile_buckets: DataFrame,
    items: DataFrame,
    counters: PackedCounterLayout,
    config: MatchConfig,
) -> DataFrame:
    """Join windows to items in their tile's buckets on nearby fingerprint blocks and add the Hamming ``distance``."""
    blocks = HammingBlocks(config.radius, config.n_blocks)
    bucket_key = ["n_words", "shelf"]
    table = F.col("table")
    n_words = F.col("n_words")
    offset = F.col("offset")
    slot = F.xxhash64(*bucket_key, "key").alias("slot")

    candidate_items = items.join(
        tile_buckets.select(bucket_key).distinct(), bucket_key, "left_semi"
    )
    item_fingerprints = _with_fingerprint_table(
        candidate_items, ["item", *bucket_key], counters
    ).select(
        "item",
        *bucket_key,
        counters.fingerprint(table[0], table[n_words]).alias("item_print"),
    )
    item_fingerprints = saved(item_fingerprints)
    keyed = item_fingerprints.withColumn(
        "key", F.explode(blocks.nearby_keys(F.col("item_print")))
    )
    index = keyed.select(slot, "item", "item_print")

    trimmed_tiles = tile_buckets.withColumn(
        "words", F.slice("words", 1, F.col("n_starts") + n_words - 1)
    )
    windows = (
        _with_fingerprint_table(
            trimmed_tiles, [*_TILE_KEY, "n_starts", *bucket_key], counters
        )
        .select(
            "*",
            F.posexplode(F.slice(table, 1, F.col("n_starts"))).alias(
                "offset", "before"
            ),
        )
        .withColumn("after", F.explode(F.slice(table, offset + n_words + 1, 1)))
        .select(
            *_WINDOW_KEY,
            "shelf",
            counters.fingerprint(F.col("before"), F.col("after")).alias("print"),
        )
    )

    def explode_probes(df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.explode(blocks.keys(F.col("print")))).withColumn(
            "slot", slot
        )

    if item_fingerprints.count() > _SMALL_BENCHMARK_ITEMS:
        windows = saved(windows)
        index = index.filter(
            BloomFilter.of(explode_probes(windows).select("slot")).might_contain("slot")
        )
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    return (
        explode_probes(windows)
        .join(broadcast_if_small(index), "slot")
        .select(*_WINDOW_KEY, "item", distance.alias("distance"))
    )


def _with_fingerprint_table(
    df: DataFrame, keys: list[str], counters: PackedCounterLayout
) -> DataFrame:
    """Build a prefix-sum ``table`` for each ``words`` array, used to compute its window fingerprints."""
    words = spread(df.select(*keys, "words"), *keys).select(
        *keys, F.posexplode("words").alias("position", "word")
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = words.withColumn(
        "totals", counters.running_totals(F.col("word"), cumulative_window)
    )
    return totals.groupBy(*keys).agg(counters.table(F.col("totals")).alias("table"))


def _verify_candidates(
    candidates: DataFrame,
    tiles: DataFrame,
    bags: DataFrame,
    weights: DataFrame,
    default_weight: Column,
    config: MatchConfig,
) -> DataFrame:
    """Filter candidates by exact weighted Jaccard similarity, adding the document ``id`` and the ``similarity``."""
    pair_key = [*_WINDOW_KEY, "id", "item", "distance"]
    bags = bags.join(candidates.select("item").distinct(), "item", "left_semi")
    windows = spread(candidates, *_TILE_KEY).join(spread(tiles, *_TILE_KEY), _TILE_KEY)
    windows = windows.withColumn(
        "words", F.slice("words", F.col("offset") + 1, F.col("n_words"))
    )
    counts = (
        _explode_shingles(windows, pair_key, config)
        .groupBy(*pair_key, "shingle")
        .agg(F.count("*").alias("in_window"))
    )
    joined = counts.join(weights, "shingle", "left").join(
        broadcast_if_small(bags), ["item", "shingle"], "left"
    )
    weight = F.coalesce("weight", default_weight)
    overlap = F.least("in_window", F.coalesce("in_item", F.lit(0)))
    sums = joined.groupBy(*pair_key).agg(
        F.sum(weight * overlap).alias("shared"),
        F.sum(weight * F.col("in_window")).alias("window_weight"),
    )
    item_weight = F.sum(weight * F.col("in_item")).alias("item_weight")
    item_weights = bags.join(weights, "shingle").groupBy("item").agg(item_weight)
    similarity = F.col("shared") / (
        F.col("window_weight") + F.col("item_weight") - F.col("shared")
    )
    scored = sums.join(broadcast_if_small(item_weights), "item").withColumn(
        "similarity", similarity
    )
    with_start_word = scored.withColumn(
        "start_word", F.col("first_word") + F.col("offset")
    )
    return with_start_word.filter(F.col("similarity") >= config.min_similarity)
