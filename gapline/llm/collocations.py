"""Collocation mining: find frequent phrases whose parts rarely occur separately.

Splitting a phrase with count ``a`` in two gives parts with counts ``l`` and ``r``. The split's score is
``a * a / (l * r)``, the product of the conditional probabilities of each part given the other. A phrase's
score is the minimum over all its splits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.llm.frames import saved, utf8
from gapline.llm.phrase_counts import CountConfig, count_frequent_phrases
from gapline.operators.joins import broadcast_if_small
from gapline.operators.ranks import cumulative_counts

UNDETERMINED_LANG = "und"
SCORE_SCALE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for filtering and ranking collocations.

    A phrase is dropped as a fragment if a longer frequent phrase containing it accounts for at least
    ``fragment_percent`` of its occurrences. Of the rest, the ``top`` highest ranked per language are returned.
    """

    counting: CountConfig = CountConfig()
    fragment_percent: int = 50
    top: int = 2000


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return the top-scoring phrases per language as ``lang, rank, phrase, a, l, r, n, score``.

    ASCII letters are lowercased, and phrases never span a line break or any of ``.,;:!?``. ``n`` is the
    language's total word count, and the score is in millionths, rounded down. Ranks start at 1 and are ordered
    by score descending, then ``a`` descending, then the phrase's bytes.

    A NULL language becomes 'und', NULL text is treated as empty, and duplicate rows are all counted. A language
    with no frequent phrases, or an empty input, produces no rows.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(UNDETERMINED_LANG))
    counts = count_frequent_phrases(
        docs.select(lang.alias("lang"), utf8(text_col).alias("text")), config.counting
    )
    sort_key = F.struct(
        (-F.col("score")).alias("weakness"),
        (-F.col("a")).alias("rarity"),
        "phrase",
        "l",
        "r",
    )
    scored = saved(score_phrases(counts, config.fragment_percent))
    candidates = _filter_top_candidates(scored, config.top).select(
        "lang", sort_key.alias("place")
    )
    # Rank ranges of the sort key in parallel so that no single task holds all phrases of a language.
    top_phrases = cumulative_counts(
        candidates, ["lang"], "place", ranked=F.count("*")
    ).filter(F.col("ranked_below") < config.top)
    totals = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    return top_phrases.join(broadcast_if_small(totals), "lang").selectExpr(
        "lang",
        "ranked_below + 1 AS rank",
        "place.phrase",
        "-place.rarity AS a",
        "place.l",
        "place.r",
        "n",
        "-place.weakness AS score",
    )


def score_phrases(counts: DataFrame, fragment_percent: int) -> DataFrame:
    """Compute ``a``, ``l``, ``r`` and ``score`` for each multi-word phrase from ``count_frequent_phrases``.

    Fragments are excluded. If splits tie on score, the leftmost is used. The arithmetic is exact for counts
    below 10^16.
    """
    words, n_words = F.col("words"), F.size("words")
    phrases = counts.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.split("phrase", " ").alias("words"),
    )
    phrases = phrases.filter(n_words > 1)

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    # Checking one-word extensions is enough, since no longer containing phrase can be more frequent.
    subphrase = F.explode(
        F.array(slice_phrase(1, n_words - 1), slice_phrase(2, n_words - 1))
    ).alias("phrase")
    subphrases = phrases.filter(n_words > 2).select("lang", subphrase, "a")
    max_extension_counts = saved(
        subphrases.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    is_fragment = F.coalesce(
        100 * F.col("longer") >= fragment_percent * F.col("a"), F.lit(False)
    )
    non_fragments = phrases.join(
        max_extension_counts, ["lang", "phrase"], "left"
    ).filter(~is_fragment)

    k = F.col("k")
    splits = non_fragments.withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1)))
    splits = splits.select(
        "lang",
        "phrase",
        "a",
        k,
        slice_phrase(1, k).alias("left"),
        slice_phrase(k + 1, n_words - k).alias("right"),
    )
    for side, count_col in (("left", "l"), ("right", "r")):
        splits = splits.join(
            counts.withColumnsRenamed({"phrase": side, "count": count_col}),
            ["lang", side],
        )
    score = F.expr(
        f"({SCORE_SCALE} * CAST(a AS decimal(38)) * a) div (CAST(l AS decimal(38)) * r)"
    )
    min_split = F.min(F.struct(score.alias("score"), k, "l", "r")).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def _filter_top_candidates(scored: DataFrame, top: int) -> DataFrame:
    """Keep the ``top`` highest-scoring phrases per language, including ties.

    Only a score histogram is shuffled to find the cutoff, and ``SCORE_SCALE`` bounds its size per language.
    """
    scores = scored.select("lang", (-F.col("score")).alias("weakness"))
    ranked = cumulative_counts(
        scores, ["lang"], "weakness", ranked=F.count("*")
    ).filter(F.col("ranked_below") < top)
    cutoffs = ranked.groupBy("lang").agg((-F.max("weakness")).alias("cutoff"))
    return (
        scored.join(broadcast_if_small(cutoffs), "lang")
        .filter(F.col("score") >= F.col("cutoff"))
        .drop("cutoff")
    )
