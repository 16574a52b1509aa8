"""Detect and redact credentials using known patterns and statistical randomness tests.

The tests in ``randomness`` run on every long token in a key alphabet. Tokens that fail are classified as
ordinary text, and the rest as secrets. The Benjamini-Hochberg procedure sets the rejection thresholds
over the whole corpus, separately for each encoding and length class, since both affect the tests' power
and the proportion of ordinary tokens. Among the tokens classified as ordinary text, the expected
fraction of random keys is at most the false discovery rate.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapline.llm.frames import limit_arrow_batch_bytes, make_row_udf, utf8
from gapline.llm.randomness import randomness_p_value, infer_encoding

# Known secret formats: a regex whose last group captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
RANDOM = "random"

# P-values are quantized to this many levels per factor of two, to keep the corpus-wide histogram small.
_LEVELS_PER_HALVING = 8
_MAX_LEVEL = 50 * _LEVELS_PER_HALVING
_LEVEL_COUNTS = pa.schema(
    {
        "encoding": pa.string(),
        "length_class": pa.int32(),
        "level": pa.int32(),
        "n": pa.int64(),
    }
)

Stratum = tuple[str, int]


class Span(NamedTuple):
    """The location of a secret in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True, eq=False)
class SecretScanner:
    """A secret detector that combines known patterns with calibrated randomness thresholds.

    ``cleared_from`` maps each encoding and length class to the minimum p-value level of ordinary text.
    """

    cleared_from: Mapping[Stratum, int]
    min_length: int

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        false_discovery_rate: float = 0.02,
        min_length: int = 20,
    ) -> SecretScanner:
        """Fit the thresholds by testing every token of at least ``min_length`` characters in the corpus.

        Only counts by encoding, length class and level are shuffled, and quantization bounds their number. Empty
        input produces no thresholds, and scanning empty input returns an empty DataFrame.
        """
        limit_arrow_batch_bytes(docs.sparkSession)
        texts = docs.select(utf8(text_col).alias("text"))
        counts = texts.mapInArrow(
            partial(_count_levels, min_length), from_arrow_schema(_LEVEL_COUNTS)
        )
        counts = counts.groupBy("encoding", "length_class", "level").agg(
            F.sum("n").alias("n")
        )
        stratum_window = Window.partitionBy("encoding", "length_class")
        cumulative_count = F.sum("n").over(stratum_window.orderBy(F.desc("level")))
        ranked = counts.withColumn(
            "limit",
            false_discovery_rate * cumulative_count / F.sum("n").over(stratum_window),
        )
        rejected = ranked.where(
            F.pow(0.5, F.col("level") / _LEVELS_PER_HALVING) <= F.col("limit")
        )
        thresholds = (
            rejected.groupBy("encoding", "length_class").agg(F.min("level")).collect()
        )
        return cls(
            {
                (encoding, length_class): level
                for encoding, length_class, level in thresholds
            },
            min_length,
        )

    def find(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output: str = "secrets",
        whole_matches: bool = False,
    ) -> DataFrame:
        """Add or replace column ``output`` with the ``spans`` of each row's full text (empty for NULL text)."""
        return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
        spans_udf = make_row_udf(
            docs.sparkSession,
            lambda text: self.spans(text.decode(errors="replace"), whole_matches),
            return_type,
        )
        return docs.withColumn(output, spans_udf(utf8(text_col)))

    def redact(
        self, docs: DataFrame, text_col: str = "text", marker: str = "[REDACTED]"
    ) -> DataFrame:
        """Replace each secret or run of overlapping secrets with one ``marker``. Preserves all rows and NULLs."""

        def redact_text(data: bytes | None) -> str | None:
            if data is None:
                return None
            text = data.decode(errors="replace")
            segments = []
            position = 0
            for span in self.spans(text):
                if span.start >= position:
                    segments.append(text[position : span.start])
                position = max(position, span.end)
            return marker.join([*segments, text[position:]])

        return docs.withColumn(
            text_col,
            make_row_udf(docs.sparkSession, redact_text, "string")(
                F.col(text_col).cast("binary")
            ),
        )

    def spans(self, text: str, whole_matches: bool = False) -> list[Span]:
        """Return the spans of the secrets in ``text``, sorted by start and then by order in ``PATTERNS``.

        Spans of different kinds may overlap, but a random token is omitted if pattern matches fully cover it.
        An assignment's span covers its value, or with ``whole_matches`` everything from the keyword through the value.
        """
        secret_spans = [
            Span(kind, *match.span(0 if whole_matches else pattern.groups))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[pattern.groups]) >= min_length
        ]
        unmatched_mask = bytearray(b"\1") * len(text)
        for span in secret_spans:
            unmatched_mask[span.start : span.end] = bytes(span.end - span.start)
        for span, stratum, level in _score_tokens(text, self.min_length):
            if level < self.cleared_from.get(stratum, _MAX_LEVEL) and any(
                unmatched_mask[span.start : span.end]
            ):
                secret_spans.append(span)
        return sorted(secret_spans, key=lambda span: span.start)


def _score_tokens(text: str, min_length: int) -> Iterator[tuple[Span, Stratum, int]]:
    """Yield (span, stratum, level) for each long token with a known encoding. Higher levels mean smaller p-values."""
    for match in re.finditer(rf"([A-Za-z0-9+/_-]{{{min_length},}})={{0,2}}", text):
        if encoding := infer_encoding(token := match[1]):
            p_value = randomness_p_value(token, encoding)
            level = (
                min(_MAX_LEVEL, int(-math.log2(p_value) * _LEVELS_PER_HALVING))
                if p_value
                else _MAX_LEVEL
            )
            yield Span(RANDOM, *match.span()), (
                encoding,
                len(token).bit_length(),
            ), level


def _count_levels(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the tokens in one partition by stratum and level."""
    texts = (
        text.decode(errors="replace")
        for batch in batches
        for text in batch["text"].to_pylist()
    )
    counts = Counter(
        (*stratum, level)
        for text in texts
        for _, stratum, level in _score_tokens(text, min_length)
    )
    rows = [dict(zip(_LEVEL_COUNTS.names, (*key, n))) for key, n in counts.items()]
    yield pa.RecordBatch.from_pylist(rows, _LEVEL_COUNTS)
