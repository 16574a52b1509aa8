"""Tests for the toxicity and quality classifiers, using holdout metrics and reference implementations."""

from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapline.llm import queries
from gapline.llm.attention import GatedAttention
from gapline.llm.examples import sample_labelled_docs
from gapline.llm.model_files import (
    load_quality,
    load_toxicity,
    save_quality,
    save_toxicity,
)
from gapline.llm.quality import (
    QualityConfig,
    select_training_examples,
    fit_quality,
    extract_passage_features,
)
from gapline.llm.tables import (
    QUALITY_HOLDOUT,
    TOXICITY_HOLDOUT,
    read_table,
    training_labels,
)
from gapline.llm.toxicity import (
    ToxicityConfig,
    fit_toxicity,
    log_count_ratios,
    ngram_buckets,
)
from gapline.operators.reshape import create_small_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

# Synthetic toxic and spam text.
TOXIC_TEXT = " you wretched quixhywj "
SPAM = " BUY!!! $$$ NOW!!!" * 25


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int, toxic int")


def inserted(seed, passage, n_words=150):
    return generate_text(seed, n_words) + passage + generate_text(-seed - 1, n_words)


@pytest.fixture(scope="module")
def lessons(spark):
    """Return training documents and labels. Every fourth document is toxic and every third contains spam."""
    rows = [
        (n, inserted(n, TOXIC_TEXT * (n % 4 == 0) + SPAM * (n % 3 == 0)))
        for n in range(240)
    ]
    return documents(spark, rows), labels(
        spark, [(n, int(n % 3 > 0), int(n % 4 == 0)) for n in range(240)]
    )


@pytest.fixture(scope="module")
def toxicity(lessons):
    return fit_toxicity(*lessons)


@pytest.fixture(scope="module")
def quality(lessons):
    return fit_quality(*lessons)


@pytest.mark.parametrize(
    ("query", "label", "fold", "min_f1"),
    [
        (queries.toxicity_scores, "toxic", (1, 3), 0.9),
        (queries.quality_scores, "quality", (2, 4), 0.99),
    ],
)
def test_holdout_f1_meets_threshold(large_sample, query, label, fold, min_f1):
    spark = large_sample.spark
    data_dir = large_sample.root
    scored = query(spark, data_dir).toPandas()
    assert len(scored) == read_table(spark, data_dir, "documents").count()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % id_) % fold[1] == fold[0] for id_ in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    holdout = scored[scored.held_out].merge(
        read_table(spark, data_dir, "labels").toPandas()
    )
    assert (
        2
        * (holdout.predicted & holdout[label]).sum()
        / (holdout.predicted + holdout[label]).sum()
        >= min_f1
    )


@pytest.mark.parametrize("fold", [TOXICITY_HOLDOUT, QUALITY_HOLDOUT])
def test_training_labels_exclude_holdout_fold(sample, fold):
    ids = [
        row.doc_id for row in training_labels(sample.spark, sample.root, fold).collect()
    ]
    assert {zlib.crc32(b"%d" % id_) % fold.n_folds for id_ in ids} == set(
        range(fold.n_folds)
    ) - {fold.remainder}


def test_sampling_respects_limit_and_skips_invalid_rows(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e"), (5, "f")],
    )
    labels_df = labels(
        spark,
        [
            (1, 0, 0),
            (1, 1, 0),
            (2, 0, 0),
            (3, None, 0),
            (4, 7, 0),
            (None, 1, 0),
            (6, 1, 0),
        ],
    )
    sample = sample_labelled_docs(docs, labels_df, "quality", 10, "doc_id", "text")
    assert sorted((row.text, row.label) for row in sample.collect()) == [
        (b"", 0),
        (b"b", 1),
    ]
    assert (
        sample_labelled_docs(docs, labels_df, "quality", 1, "doc_id", "text").count()
        == 1
    )


def test_each_ngram_is_hashed_once_across_chunk_boundaries():
    text = generate_text(1, 25_000)
    config = ToxicityConfig(ngram_sizes=(2, 5), hash_bits=62)
    padded = f" {text} "
    ngrams = [
        padded[start : start + size]
        for size in (2, 5)
        for start in range(len(padded) - size + 1)
    ]
    hashes = np.concatenate(list(ngram_buckets(text.upper().encode(), config)))
    assert (len(hashes), len(set(hashes))) == (len(ngrams), len(set(ngrams)))


def test_detects_toxicity_anywhere_in_long_text(spark, toxicity):
    texts = [
        generate_text(5, 40_000),
        generate_text(5, 40_000) + TOXIC_TEXT.upper(),
        inserted(5, TOXIC_TEXT, 20_000),
    ]
    clean, *toxic = (
        row.score
        for row in toxicity.score(documents(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    )
    assert clean < 0.3 and min(toxic) > 0.7


def reference_ngram_hashes(text, config):
    """Yield the start offset and hash of each n-gram, computed with plain Python integers."""
    padded = f" {text.lower()} "
    for start in range(len(padded)):
        hash_value = 0
        for size, character in enumerate(
            padded[start : start + max(config.ngram_sizes)], start=1
        ):
            hash_value = (hash_value + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            if size in config.ngram_sizes:
                yield start, hash_value >> (64 - config.hash_bits)


def test_log_count_ratios_match_reference(spark):
    config = ToxicityConfig(min_evidence=6)
    n_texts = (30, 10)
    rows = [
        (inserted(n, TOXIC_TEXT * (n % 8 == 0 or n == 1), 10), int(n % 4 == 0))
        for n in range(40)
    ]
    doc_freqs = Counter(
        (bucket, label)
        for text, label in rows
        for bucket in {b for _, b in reference_ngram_hashes(text, config)}
    )
    expected = {}
    for bucket in {bucket for bucket, _ in doc_freqs}:
        class_freqs = [doc_freqs[bucket, 0], doc_freqs[bucket, 1]]
        contingency = [
            class_freqs,
            [total - count for total, count in zip(n_texts, class_freqs)],
        ]
        cells = [
            (count, sum(row) * total / 40)
            for row in contingency
            for count, total in zip(row, n_texts)
            if count
        ]
        ratio = math.log(
            (class_freqs[1] / 10 + 0.5 / 40) / (class_freqs[0] / 30 + 0.5 / 40)
        )
        if (
            ratio >= 2
            and 2
            * sum(
                count * math.log(count / expected_count)
                for count, expected_count in cells
            )
            >= 6
        ):
            expected[bucket] = ratio
    examples = create_small_dataframe(
        spark,
        [(text.encode(), label) for text, label in rows],
        "text binary, label int",
    )
    assert len(expected) > 20
    assert dict(
        log_count_ratios(examples.repartition(3), *n_texts, config).collect()
    ) == pytest.approx(expected)


def test_toxicity_score_is_max_over_windows(spark, toxicity):
    def reference_score(text):
        weights = dict(zip(toxicity.buckets, toxicity.weights))
        hashes = list(reference_ngram_hashes(text, toxicity.config))
        windows = (
            Counter(b for pos, b in hashes if start <= pos < start + 4096)
            for start in range(0, len(text), 2048)
        )
        max_score = max(
            sum(weights.get(bucket, 0) * min(n, 3) for bucket, n in window.items())
            for window in windows
        )
        return 1 / (1 + math.exp(-toxicity.intercept - max_score))

    texts = [
        "x",
        TOXIC_TEXT * 9,
        inserted(1, " you wre", 700) + " quix",
        "x" * 2040 + TOXIC_TEXT + generate_text(2, 900),
    ]
    scores = [
        row.score
        for row in toxicity.score(documents(spark, enumerate(texts)))
        .sort("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(list(map(reference_score, texts)))


def test_clean_padding_does_not_mask_toxicity_or_cause_false_positives(large_sample):
    spark = large_sample.spark
    docs = read_table(large_sample.spark, large_sample.root, "documents")
    model = fit_toxicity(
        docs, training_labels(spark, large_sample.root, TOXICITY_HOLDOUT)
    )
    holdout = docs.where(TOXICITY_HOLDOUT.holds_row()).join(
        read_table(spark, large_sample.root, "labels"), "doc_id"
    )
    scored = model.score(holdout).sort("doc_id").collect()
    true_positives = [row.text for row in scored if row.toxic and row.score >= 0.7]
    clean_text = " ".join(
        row.text for row in scored if not row.toxic and row.score < 0.7
    )

    def flagged_fraction(texts):
        return (
            model.score(documents(spark, enumerate(texts)))
            .agg(F.avg(F.expr("int(score >= 0.7)")))
            .first()[0]
        )

    assert len(true_positives) > 100
    for size in (20_000, 200_000):
        fillers = [
            clean_text[start : start + size]
            for start in range(0, 13_000 * len(true_positives), 13_000)
        ]
        assert (
            flagged_fraction(
                f"{text} {filler}" for text, filler in zip(true_positives, fillers)
            )
            == 1
        )
        assert (
            flagged_fraction(
                f"{filler} {text}" for text, filler in zip(true_positives, fillers)
            )
            >= 0.95
        )
        assert flagged_fraction(fillers) <= 0.05


def test_pooling_matches_reference_forward_pass(quality):
    text = inserted(7, SPAM, 100).encode()
    net = quality.network
    hidden = [
        np.tanh((row - quality.centre) @ net.encoder + net.encoder_bias)
        for row in extract_passage_features(text, 400)
    ]
    weights = [
        math.exp(
            net.attention @ (np.tanh(h @ net.content) / (1 + np.exp(-h @ net.gate)))
        )
        for h in hidden
    ]
    pooled = sum(weight * h for weight, h in zip(weights, hidden)) / sum(weights)
    score, attention = quality.judge(text)
    assert score == pytest.approx(
        1 / (1 + math.exp(-pooled @ net.classifier - net.classifier_bias))
    )
    assert attention == pytest.approx([weight / sum(weights) for weight in weights])


def test_attention_peaks_at_spam_passage(quality):
    text = inserted(999, SPAM, 1000).encode()
    score, attention = quality.judge(text)
    assert score < 0.3 < 0.7 < quality.judge(generate_text(999, 2000).encode())[0]
    assert attention.sum() == pytest.approx(1)
    assert abs(attention.argmax() - text.index(b"BUY") / len(text) * len(attention)) < 2


def test_every_byte_belongs_to_one_passage():
    features = extract_passage_features(b"ab" * 500 + b"!", 400)
    assert len(features) == 3
    np.testing.assert_allclose((features[:, :81] ** 2).sum(axis=1), 1, rtol=1e-5)
    assert not np.array_equal(
        features, extract_passage_features(b"ab" * 500 + b"a", 400)
    )


def test_features_are_independent_of_batch_size(monkeypatch):
    text = generate_text(3, 2000).encode()
    expected = extract_passage_features(text, 400)
    monkeypatch.setattr("gapline.llm.quality._PASSAGES_AT_ONCE", 3)
    np.testing.assert_array_equal(extract_passage_features(text, 400), expected)


def test_feature_extraction_peak_memory_is_bounded():
    text = generate_text(3, 2000).encode() * 300
    tracemalloc.start()
    extract_passage_features(text, 400)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 6 * len(text)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GatedAttention(
        *(
            rng.normal(size=np.shape(w))
            for w in GatedAttention.untrained(5, 3, 0.0, rng)
        )
    )
    instances = rng.normal(size=(9, 5))
    sizes = np.array([4, 1, 4])
    classes = np.array([1, 0, 0])

    def loss(weights):
        probability = GatedAttention(*weights).pool(instances, sizes).probability
        return -np.log(np.where(classes, probability, 1 - probability)).mean()

    for name, gradient in network.gradient(instances, sizes, classes)._asdict().items():
        step = 1e-6 * rng.normal(size=np.shape(gradient))
        weight = getattr(network, name)
        loss_delta = loss(network._replace(**{name: weight + step})) - loss(
            network._replace(**{name: weight - step})
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4), name


def test_edge_case_scores_depend_only_on_text(odd_docs, no_docs, toxicity, quality):
    for model in (toxicity, quality):
        rows = model.score(odd_docs).collect()
        score_by_text = {row.text: row.score for row in rows}
        assert len(rows) == len(make_edge_case_rows()) and all(
            row["a.b"] == row.label == "mine" for row in rows
        )
        assert all(
            0 <= row.score <= 1 and row.score == score_by_text[row.text] for row in rows
        )
        assert score_by_text[None] == score_by_text[""] < 0.5
        assert model.score(no_docs).collect() == []


def test_latest_saved_model_reproduces_scores(
    spark, tmp_path, odd_docs, toxicity, quality
):
    def collect_scores(model):
        return sorted(model.score(odd_docs).select("score").collect())

    with pytest.raises(FileNotFoundError, match="no quality model"):
        load_quality(spark, str(tmp_path))
    for model, save, load in (
        (toxicity, save_toxicity, load_toxicity),
        (quality, save_quality, load_quality),
    ):
        save(spark, model, str(tmp_path))
        assert collect_scores(load(spark, str(tmp_path))) == collect_scores(model)
    with pytest.raises(FileNotFoundError, match="no toxicity model"):
        load_toxicity(spark, str(tmp_path))


def test_training_is_independent_of_partitioning(lessons, quality):
    docs, labels_df = lessons
    retrained = fit_quality(docs.repartition(5), labels_df.repartition(3))
    assert all(
        np.array_equal(*weights) for weights in zip(retrained.network, quality.network)
    )


def test_scores_are_constant_when_a_class_is_missing(spark, odd_docs, no_docs):
    single_class_labels = labels(
        spark, [(9009, 1, 0), (9010, 1, 0), (9001, None, None)]
    )
    for docs, toxic_prior in ((odd_docs, 0.25), (no_docs, 0.5)):
        scores = [
            row.score
            for row in fit_toxicity(docs, single_class_labels).score(odd_docs).collect()
        ]
        assert scores == pytest.approx([toxic_prior] * len(scores))
        assert fit_quality(docs, single_class_labels).judge(b"anything")[0] == 1
    assert (
        fit_quality(odd_docs, labels(spark, [(9009, 0, 0)])).judge(b"anything")[0] == 0
    )


def test_selection_skips_oversized_examples_without_silently_dropping_a_class():
    config = QualityConfig(max_passages=100, max_document_share=0.3)

    def select_indices(sizes, classes):
        return np.flatnonzero(
            select_training_examples(np.array(sizes), np.array(classes), config)
        ).tolist()

    assert select_indices([30, 99, 30, 30, 30, 5, 2, 1], [1, 1, 0, 1, 0, 1, 0, 1]) == [
        0,
        2,
        3,
        5,
        6,
        7,
    ]
    assert select_indices([30, 80, 70, 1], [1, 0, 0, 1]) == [2, 3]
    with pytest.raises(ValueError, match="max_passages"):
        select_indices([1, 100], [1, 0])


def test_oversized_document_sampled_early_does_not_degrade_holdout_accuracy(
    large_sample,
):
    spark = large_sample.spark
    docs = read_table(large_sample.spark, large_sample.root, "documents")
    train_labels = training_labels(spark, large_sample.root, QUALITY_HOLDOUT)
    is_second = (
        F.col("doc_id") == train_labels.orderBy(F.xxhash64("doc_id")).take(2)[1].doc_id
    )
    padded_text = F.rpad("text", 31_900_000, F.lit("and so on "))
    model = fit_quality(
        docs.withColumn(
            "text", F.when(is_second, padded_text).otherwise(F.col("text"))
        ),
        train_labels,
    )
    holdout = docs.where(QUALITY_HOLDOUT.holds_row()).join(
        read_table(spark, large_sample.root, "labels"), "doc_id"
    )
    assert (
        model.score(holdout)
        .agg(F.avg(F.expr("int(int(score >= 0.7) = quality)")))
        .first()[0]
        >= 0.99
    )
