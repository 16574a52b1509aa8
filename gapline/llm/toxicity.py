"""Toxicity scores from a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

The method is that of Wang and Manning, "Baselines and Bigrams" (2012): an n-gram's feature is its count
times its log-count ratio, so the penalty of the linear model bears lightly on n-grams that naive Bayes
already trusts. Counts saturate early, so repetition does not turn a harmless word into an insult.

No weight is negative, so clean text never makes up for an insult. And a text is as toxic as the worst of its
overlapping windows, so faint hints do not add up over a long clean one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapline.functions.numeric import sigmoid
from gapline.llm.examples import sample_labelled_docs
from gapline.llm.frames import limit_arrow_batch_bytes, make_batch_udf, saved, utf8

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Negative coefficients that make up no more than this share of all are simply left out.
_NEGLIGIBLE_SHARE = 0.02


@dataclass(frozen=True)
class ToxicityConfig:
    """How the classifier is fitted.

    ``max_examples`` bounds the sample of labelled documents. Of their hashed n-grams, the model takes all that
    lean to toxic texts by ``min_log_ratio`` with a G statistic of ``min_evidence``, however many they are.
    A window is two strides of ``stride_chars`` long, and an n-gram counts at most ``saturation`` times in it.
    """

    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6)
    hash_bits: int = 22
    saturation: int = 3
    stride_chars: int = 2048
    max_examples: int = 20_000
    min_evidence: float = 15.0
    min_log_ratio: float = 2.0
    smoothing: float = 0.5
    penalty: float = 0.01
    max_iterations: int = 30


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """The hash ``buckets`` of the n-grams in use, and for each its log-count ratio times its coefficient."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float
    config: ToxicityConfig

    def score(
        self, docs: DataFrame, text_col: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add or replace column ``output``: the chance that the row's text is toxic anywhere.

        Every row is scored by its whole text alone, and further words at its end never lower the score. A NULL
        text scores as an empty one, by the intercept. An empty table gives an empty one.
        """

        def worst_window(strides: Iterator[np.ndarray]) -> float:
            windows = (
                first + second for first, second in pairwise(chain([0], strides))
            )
            return max(
                (self.weights * np.minimum(counts, self.config.saturation)).sum()
                for counts in windows
            )

        def log_odds(texts: pa.Array) -> pa.Array:
            found = _count_buckets_per_stride(self.buckets, self.config, texts)
            return pa.array(
                [self.intercept + worst_window(strides) for strides in found],
                pa.float64(),
            )

        return docs.withColumn(
            output,
            sigmoid(
                make_batch_udf(docs.sparkSession, log_odds, "double")(utf8(text_col))
            ),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityConfig = ToxicityConfig(),
    *,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 0 or 1; see ``labelled_sample`` for odd rows.

    If no n-gram tells the classes apart, as when one has no examples, every text gets the smoothed share
    of toxic examples: 0.5 without any.
    """
    examples = sample_labelled_docs(
        docs, labels, label_col, config.max_examples, id_col, text_col
    )
    n_clean, n_toxic = examples.agg(
        F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)
    ).first()
    ratios = (
        sorted(log_count_ratios(examples, n_clean, n_toxic, config).collect())
        if n_clean and n_toxic
        else []
    )
    if not ratios:
        return ToxicityModel(
            np.empty(0, int),
            np.empty(0),
            float(np.log((n_toxic + 1) / (n_clean + 1))),
            config,
        )

    buckets, scales = map(np.array, zip(*ratios))
    balanced = (
        (n_clean + n_toxic)
        / 2
        / F.when(F.col("label") == 1, n_toxic).otherwise(n_clean)
    )
    features = _with_scaled_features(examples, buckets, scales, config).select(
        "features", "label", balanced.alias("weight")
    )
    coefficients, intercept = _fit_non_negative(saved(features), len(buckets), config)
    used = coefficients > 0
    return ToxicityModel(
        buckets[used], (coefficients * scales)[used], intercept, config
    )


def _fit_non_negative(
    examples: DataFrame, n_features: int, config: ToxicityConfig
) -> tuple[np.ndarray, float]:
    """Logistic regression, fitted again without the features that came out negative until those are negligible.

    MLlib can bound the coefficients itself, but with many thousands of features that fit misses many toxic texts.
    """
    learner = LogisticRegression(
        featuresCol="active",
        weightCol="weight",
        regParam=config.penalty,
        standardization=False,
        maxIter=config.max_iterations,
    )
    coefficients = np.ones(n_features)
    while True:
        mask = ElementwiseProduct(
            scalingVec=Vectors.dense(coefficients > 0),
            inputCol="features",
            outputCol="active",
        )
        fitted = learner.fit(mask.transform(examples))
        coefficients = fitted.coefficients.toArray()
        if (
            -coefficients[coefficients < 0].sum()
            <= _NEGLIGIBLE_SHARE * np.abs(coefficients).sum()
        ):
            return np.maximum(coefficients, 0), fitted.intercept


def ngram_buckets(text: bytes, config: ToxicityConfig) -> Iterator[np.ndarray]:
    """The hashes of all n-grams of the lower-cased text between two spaces, a stride at a time."""
    characters = f" {text.decode(errors='replace').lower()} "
    longest = max(config.ngram_sizes)
    for start in range(0, len(characters), config.stride_chars):
        stretch = characters[start : start + config.stride_chars + longest - 1]
        codes = np.frombuffer(stretch.encode("utf-32-le"), np.uint32).astype(np.uint64)
        hashes = np.zeros(len(codes) + 1, np.uint64)
        wanted = []
        for size in range(1, longest + 1):
            hashes = (hashes[:-1] + codes[size - 1 :]) * _MULTIPLIER
            if size in config.ngram_sizes:
                wanted.append(hashes[: config.stride_chars])
        yield (np.concatenate(wanted) >> np.uint64(64 - config.hash_bits)).view(
            np.int64
        )


def log_count_ratios(
    examples: DataFrame, n_clean: int, n_toxic: int, config: ToxicityConfig
) -> DataFrame:
    """The buckets that tell of toxic texts, each with the log ratio of its shares of those and of the clean ones.

    The smoothing is divided in proportion to the classes, so that a rare n-gram leans to neither.
    """
    limit_arrow_batch_bytes(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        partial(_count_texts, config), "bucket long, clean int, toxic int"
    )
    counts = partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean = F.col("clean")
    toxic = F.col("toxic")
    floor = config.smoothing / (n_clean + n_toxic)
    apart = _log_likelihood(clean, n_clean) + _log_likelihood(toxic, n_toxic)
    evidence = 2 * (apart - _log_likelihood(clean + toxic, n_clean + n_toxic))
    ratio = F.log((toxic / n_toxic + floor) / (clean / n_clean + floor))
    is_telling = (evidence >= config.min_evidence) & (ratio >= config.min_log_ratio)
    return counts.filter(is_telling).select("bucket", ratio.alias("ratio"))


def _log_likelihood(hits: Column, trials: int) -> Column:
    """Of a binomial at its best rate. The logarithm of zero is NULL, and such a term counts as zero."""
    return sum(
        F.coalesce(count * F.log(count / trials), F.lit(0.0))
        for count in (hits, trials - hits)
    )


def _count_texts(
    config: ToxicityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per bucket, how many clean and toxic texts of one partition hold it."""
    counts = np.zeros((2, 2**config.hash_bits), np.int32)
    last_text = np.zeros(2**config.hash_bits, np.int32)
    number = 0
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            number += 1
            for buckets in ngram_buckets(text, config):
                counts[label][buckets[last_text[buckets] != number]] += 1
                last_text[buckets] = number
    seen = np.flatnonzero(last_text)
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _count_buckets_per_stride(
    buckets: np.ndarray, config: ToxicityConfig, texts: pa.Array
) -> Iterator[Iterator[np.ndarray]]:
    """For each text and each of its strides, the count of each of the ``buckets``."""
    positions = np.zeros(2**config.hash_bits, np.min_scalar_type(len(buckets)))
    positions[buckets] = np.arange(1, len(buckets) + 1)
    for text in texts.to_pylist():
        found = (positions[hashed] for hashed in ngram_buckets(text, config))
        yield (
            np.bincount(some[some > 0] - 1, minlength=len(buckets)) for some in found
        )


def _with_scaled_features(
    examples: DataFrame, buckets: np.ndarray, scales: np.ndarray, config: ToxicityConfig
) -> DataFrame:
    """The examples with the sparse vector ``features`` of their whole texts, which is what their labels judge."""

    def terms(texts: pa.Array) -> pa.Array:
        counts = (
            np.minimum(sum(strides), config.saturation)
            for strides in _count_buckets_per_stride(buckets, config, texts)
        )
        found = [np.arange(len(buckets)).repeat(own) for own in counts]
        return pa.array(found, pa.list_(pa.int64())).cast(pa.list_(pa.string()))

    vocabulary = [str(position) for position in range(len(buckets))]
    counting = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="counts"
    )
    scaling = ElementwiseProduct(
        scalingVec=Vectors.dense(scales), inputCol="counts", outputCol="features"
    )
    with_terms = examples.withColumn(
        "terms", make_batch_udf(examples.sparkSession, terms, "array<string>")("text")
    )
    return scaling.transform(counting.transform(with_terms))
