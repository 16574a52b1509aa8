"""Document quality scoring with attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded, gated attention weights the passages, and a
classifier scores their weighted mean. Labels are document-level only; the attention learns which
passages matter, so a page of prose with one spam passage is scored on that spam.
"""

from __future__ import annotations

import operator
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.llm.attention import GatedAttention
from gapline.llm.examples import sample_labelled_docs
from gapline.llm.frames import make_row_udf, utf8

# Byte classes. All unlisted bytes fall into one additional class for symbols.
_BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    bytes(range(128, 256)),
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            _N_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ]
)
_TRIGRAM_BITS = 6
_N_WORD_FEATURES = 3
_PASSAGES_AT_ONCE = 256
N_FEATURES = _N_BYTE_CLASSES**2 + 2**_TRIGRAM_BITS + _N_WORD_FEATURES


@dataclass(frozen=True)
class QualityConfig:
    """Training settings for the quality classifier.

    The training sample contains at most ``max_examples`` whole labelled documents and ``max_passages``
    passages in total. Only those passages' features are collected to the driver. A document that would use more
    than ``max_document_share`` of the passage budget is skipped, unless it is the shortest in its class.
    """

    passage_bytes: int = 400
    max_examples: int = 10_000
    max_passages: int = 80_000
    max_document_share: float = 0.01
    width: int = 16
    steps: int = 1500
    batch_size: int = 48
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 42


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained network and the mean feature vector used to centre its inputs."""

    network: GatedAttention
    centre: np.ndarray
    passage_bytes: int

    def judge(self, text: bytes) -> tuple[float, np.ndarray]:
        """Return the quality score of one text and the attention weight of each passage."""
        if not text.strip():
            return 0.0, np.empty(0)
        features = extract_passage_features(text, self.passage_bytes) - self.centre
        pooled = self.network.pool(features, np.array([len(features)]))
        return pooled.probability[0], pooled.attention

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``score``, the probability that the text is high quality, and per-passage ``attention``.

        Each row's score depends only on its text. A NULL, empty or blank text has no passages and scores 0. An
        empty input returns an empty DataFrame.
        """
        prediction = make_row_udf(
            docs.sparkSession, self.judge, "score double, attention array<double>"
        )(utf8(text_col))
        return docs.withColumns(
            {"score": prediction.score, "attention": prediction.attention}
        )

    def keep_good(
        self, docs: DataFrame, min_score: float, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
        score_udf = make_row_udf(
            docs.sparkSession, lambda text: self.judge(text)[0], "double"
        )
        return docs.filter(score_udf(utf8(text_col)) >= min_score)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityConfig = QualityConfig(),
    *,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels``; see ``sample_labelled_docs`` for edge cases.

    Empty texts are ignored. With examples of only one class, the model predicts that class for every text
    that has passages; with no examples it predicts 1, as there is no negative evidence. Raises ``ValueError`` if
    both classes are present but ``max_passages`` is too small for one example of each.
    """
    examples = sample_labelled_docs(
        docs, labels, label_col, config.max_examples, id_col, text_col
    )
    bags, targets = _collect_bags(examples, config)
    rng = np.random.default_rng(config.seed)
    if targets.all() or not targets.any():
        constant_network = GatedAttention.untrained(
            N_FEATURES, config.width, np.inf if targets.all() else -np.inf, rng
        )
        return QualityModel(
            constant_network, np.zeros(N_FEATURES), config.passage_bytes
        )

    feature_mean = np.mean([bag.mean(axis=0) for bag in bags], axis=0)
    network = GatedAttention.untrained(
        N_FEATURES, config.width, np.log(targets.mean() / (1 - targets.mean())), rng
    )
    batches = rng.integers(len(bags), size=(config.steps, config.batch_size))
    for bag in bags:
        bag -= feature_mean
    network = network.trained(
        bags, targets, batches, config.learning_rate, config.weight_decay
    )
    return QualityModel(network, feature_mean, config.passage_bytes)


def extract_passage_features(text: bytes, passage_bytes: int) -> np.ndarray:
    """Split a text evenly into passages of at most ``passage_bytes`` and return one feature row per passage.

    The features are byte-class bigram frequencies, hashed byte trigram frequencies, and word repetition
    and length statistics. A square-root transform stabilises the variance of the frequencies.
    """
    n_passages = -(-len(text) // passage_bytes)
    offsets = np.arange(n_passages + 1) * len(text) // n_passages
    chunks = (
        offsets[start : start + _PASSAGES_AT_ONCE + 1]
        for start in range(0, n_passages, _PASSAGES_AT_ONCE)
    )
    return np.concatenate(
        [_extract_chunk_features(text, chunk_offsets) for chunk_offsets in chunks]
    )


def _extract_chunk_features(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Extract features for a chunk of adjacent passages. Intermediate arrays are many times the chunk's size."""
    n_passages = len(offsets) - 1
    sizes = np.diff(offsets)
    passage_ids = np.arange(n_passages).repeat(sizes)

    def compute_frequencies(bin_ids: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_bins + bin_ids, minlength=n_passages * n_bins
        )
        return counts.reshape(n_passages, n_bins) / sizes[:, None]

    prefix = text[max(0, offsets[0] - 2) : offsets[0]].rjust(2, b"\n")
    data = np.frombuffer(prefix + text[offsets[0] : offsets[-1]], np.uint8)
    byte_classes = _BYTE_TO_CLASS[data]
    codes = data.astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _TRIGRAM_BITS)
    word_features = [
        _extract_word_features(text[start:end].split())
        for start, end in pairwise(offsets.tolist())
    ]
    bigram_features = compute_frequencies(
        byte_classes[1:-1] * _N_BYTE_CLASSES + byte_classes[2:], _N_BYTE_CLASSES**2
    )
    return np.sqrt(
        np.hstack(
            [
                bigram_features,
                compute_frequencies(trigrams, 2**_TRIGRAM_BITS),
                word_features,
            ],
            dtype=np.float32,
        )
    )


def _extract_word_features(words: list[bytes]) -> tuple[float, float, float]:
    """Return the duplicate word ratio, the consecutive repeat ratio and the inverse mean word length."""
    if not words:
        return 0.0, 0.0, 0.0
    n_consecutive_repeats = sum(map(operator.eq, words, words[1:]))
    return (
        1 - len(set(words)) / len(words),
        n_consecutive_repeats / len(words),
        len(words) / len(b"".join(words)),
    )


def select_training_examples(
    sizes: np.ndarray, labels: np.ndarray, config: QualityConfig
) -> np.ndarray:
    """Return a mask of the examples to train on, given their passage counts and labels in sampling order.

    The shortest example of each class is selected first. The rest are added greedily if they fit both the
    per-document limit and the remaining passage budget, so a skipped example never blocks later ones.
    """
    is_selected = np.zeros(len(sizes), bool)
    is_selected[
        [
            np.where(labels == label, sizes, np.inf).argmin()
            for label in np.unique(labels)
        ]
    ] = True
    budget = config.max_passages - sizes[is_selected].sum()
    if budget < 0:
        raise ValueError(
            f"The shortest examples of each class need {-budget} more passages than max_passages allows"
        )
    for index in np.flatnonzero(
        ~is_selected & (sizes <= config.max_document_share * config.max_passages)
    ):
        if sizes[index] <= budget:
            is_selected[index], budget = True, budget - sizes[index]
    return is_selected


def _collect_bags(
    examples: DataFrame, config: QualityConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect the passage features and labels of the selected examples, in sampling order.

    Feature extraction is skipped when there are fewer than two classes.
    """
    n_passages = F.ceil(F.length("text") / config.passage_bytes)
    metadata = (
        examples.filter(n_passages > 0)
        .select("draw", n_passages, "label")
        .toArrow()
        .sort_by("draw")
    )
    sample_keys, sizes, labels = (column.to_numpy() for column in metadata.columns)
    if len(np.unique(labels)) < 2:
        return [], labels
    is_selected = select_training_examples(sizes, labels, config)
    sample_keys = sample_keys[is_selected]
    sizes = sizes[is_selected]
    labels = labels[is_selected]
    selected_keys_df = examples.sparkSession.createDataFrame(
        pa.table({"draw": sample_keys})
    )

    def encode_features(text: bytes) -> bytes:
        return (
            extract_passage_features(text, config.passage_bytes)
            .astype(np.float16)
            .tobytes()
        )

    encode_udf = make_row_udf(examples.sparkSession, encode_features, "binary")
    features_df = examples.join(F.broadcast(selected_keys_df), "draw").select(
        "draw", encode_udf("text").alias("features")
    )
    table = features_df.toArrow()
    # Use views of one large array: unlike thousands of small arrays, it releases its memory after training.
    bags = np.split(
        np.empty((sizes.sum(), N_FEATURES), np.float32), sizes.cumsum()[:-1]
    )
    for index, features in zip(
        sample_keys.searchsorted(table["draw"].to_numpy()), table["features"]
    ):
        bags[index][:] = np.frombuffer(features.as_buffer(), np.float16).reshape(
            -1, N_FEATURES
        )
    return bags, labels
