"""Tests for the secret scanner. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from gapline.llm import queries
from gapline.llm.randomness import (
    ENCODINGS,
    randomness_p_value,
    chi_squared_tail,
    infer_encoding,
    runs_p_value,
    serial_correlation_p_value,
)
from gapline.llm.secret_scan import SecretScanner
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, sort_rows

PATTERNS_ONLY = SecretScanner({}, min_length=10**6)


def key(encoding, length, seed):
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 \"API_Key\" :  'abc.de'", [("assign", 16, 22)]),
        ("passwd=abcde secret\t=abcdef to\u212aen=abcdef", []),
        ("token=token =abcdef", []),
        ("mypassword=secret=abcdef", [("assign", 11, 24)]),
        (f"AKIA{'X' * 15} xAKIA{'X' * 16}y", [("access", 21, 41)]),
        (f"{'a' * 23} g{'0' * 24}A", [("hex", 25, 49)]),
        (f"token={'f' * 24}", [("assign", 6, 30), ("hex", 6, 30)]),
        (
            f"apikey:AKIA{'1' * 24}",
            [("assign", 7, 35), ("access", 7, 35), ("hex", 11, 35)],
        ),
    ],
)
def test_pattern_boundary_cases(text, expected):
    assert PATTERNS_ONLY.spans(text) == expected


def test_p_values_match_reference_values():
    for critical_value, dof in ((3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63)):
        assert chi_squared_tail(critical_value, dof) == pytest.approx(0.05, abs=1e-4)
    assert (
        runs_p_value([True] * 10 + [False] * 10)
        == pytest.approx(3.545e-5, rel=0.01)
        == runs_p_value([True, False] * 10)
    )
    assert serial_correlation_p_value(list(range(40))) < 1e-8


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_keys_pass_randomness_tests_at_nominal_rate(encoding):
    assert infer_encoding(key(encoding, 500, 0)) == encoding
    p_values = np.array(
        [randomness_p_value(key(encoding, 40, seed), encoding) for seed in range(1000)]
    )
    assert 0.02 < (p_values < 0.05).mean() < 0.08


def test_flags_random_tokens_but_not_structured_tokens(spark):
    secrets = [
        key(encoding, length, length)
        for encoding in list(ENCODINGS)[1:]
        for length in range(24, 64, 2)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "0123456789ABCDEF0123456789ABCDEF",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "usr/local/lib/python3/site/packages",
        "quarterly-report-2024-final-draft",
        "A1A1A1A1A1A1A1A1A1A1A1A1",
        "12345678901234567890123",
    ]
    docs = documents(
        spark,
        enumerate(
            f"{generate_text(1, 9)} {token}, {generate_text(2, 9)}"
            for token in secrets + non_secrets
        ),
    )
    rows = SecretScanner.calibrate(docs).find(docs).collect()
    detected = {row.text[span.start : span.end] for row in rows for span in row.secrets}
    assert detected <= set(secrets) and len(detected) >= 0.97 * len(secrets)


def test_calibration_applies_benjamini_hochberg_per_length_class(spark):
    def find_borderline_token(length):
        candidates = (key("base62", length, seed) for seed in range(10**4))
        return next(
            token
            for token in candidates
            if 0.005 < randomness_p_value(token, "base62") < 0.012
        )

    short_token = find_borderline_token(24)
    long_token = find_borderline_token(40)
    words = [f"Unquestionablylongword{suffix}" for suffix in "abcdefghij" * 5]
    keys = [key("base62", 44, seed) for seed in range(50)]
    docs = documents(spark, enumerate([short_token, long_token, *words, *keys]))
    scanner = SecretScanner.calibrate(docs)
    assert (scanner.spans(short_token), scanner.spans(long_token)) == (
        [],
        [("random", 0, 40)],
    )


def test_query_counts_and_lists_spans(spark, tmp_path):
    rows = [(1, f"é token={'f' * 24} {key('base62', 40, 2)}"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:2:32,hex:8:32"
    assert sort_rows(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},random:33:73",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = {
        "😀 \"API_Key\" :  'abc.de'": (1, 0, 0, "assign:3:22"),
        "mypassword=secret=abcdef passwd=abcde": (1, 0, 0, "assign:2:24"),
        f"\ufeff\0apikey:AKIA{'1' * 24}": (
            1,
            1,
            1,
            "assign:2:37,access:9:37,hex:13:37",
        ),
    }
    documents(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = [
        (*counts, hashlib.sha256(spans.encode()).hexdigest())
        for *counts, spans in cases.values()
    ]
    assert [row[1:5] for row in actual] == expected


def test_redacts_overlapping_secrets_once_at_end_of_long_text(spark):
    long_text = generate_text(1, 50_000)
    docs = documents(spark, [(1, f"{'e' * 30} {long_text} secret: 'AKIA{'1' * 24}.x'")])
    assert (
        SecretScanner.calibrate(docs).redact(docs).first().text
        == f"[REDACTED] {long_text} secret: '[REDACTED]'"
    )


def test_edge_case_rows_are_not_flagged_or_redacted(odd_docs, no_docs):
    scanner = SecretScanner.calibrate(odd_docs)
    assert [row.secrets for row in scanner.find(odd_docs).collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert sort_rows(scanner.redact(odd_docs).collect()) == sort_rows(
        odd_docs.collect()
    )
    assert SecretScanner.calibrate(no_docs).find(no_docs).collect() == []


def test_query_matches_regex_scan_on_sample_data(sample, sample_texts):
    def scan_with_regex(text):
        assign_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        rules = [
            ("assign", assign_pattern, 6),
            ("access", "(AKIA[A-Z0-9]+)", 20),
            ("hex", "([0-9a-f]+)", 24),
        ]
        spans = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[1]) >= min_length
            ]
            for kind, pattern, min_length in rules
        ]
        serialized = ",".join(
            ":".join(map(str, span))
            for span in sorted(sum(spans, []), key=lambda span: span[1])
        )
        return *map(len, spans), hashlib.sha256(serialized.encode()).hexdigest()

    expected = [(id_, *scan_with_regex(text)) for id_, text in sample_texts.items()]
    assert any(sum(row[1:4]) for row in expected)
    actual = queries.secret_spans(sample.spark, sample.root).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
