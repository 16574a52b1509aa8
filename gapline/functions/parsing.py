"""Strict string parsers that return NULL for malformed input.

Spark's casts are too permissive (``1d`` as a number, ``2024-1`` as a date), so the format is
validated before casting.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_NUMBER = r"^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_NON_FINITE = r"(?i)^\s*+(?:nan|[+-]?inf(?:inity)?)\s*+\z"
_BIGINT_LIMIT = float(2**63)

# Validation patterns for non-numeric types.
_TYPE_PATTERNS = {
    "boolean": r"(?i)^(?:t|true|f|false|y|yes|n|no|0|1)\z",
    "date": rf"^{_DATE}\z",
    "timestamp_ntz": rf"^{_DATE}[ T]{_TIME}(?:\.[0-9]++)?\z",
    "timestamp": rf"^{_DATE}[ T]{_TIME}(?:\.[0-9]++)?(?:Z|[+-][0-9:]++)?\z",
}


def _extract_trimmed(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, rf"(?U)^\s*+({pattern})\s*+\z", 1)


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is NULL, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with NULL."""
    return F.when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring surrounding whitespace."""
    return _extract_trimmed(text, _DATE).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, independent of the session time zone."""
    return _extract_trimmed(text, f"{_DATE} {_TIME}").try_cast("timestamp_ntz")


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(number) < math.inf), number)


def parse_count(text: Column) -> Column:
    """Parse a number and truncate it toward zero, returning NULL outside the signed 64-bit range."""
    number = parse_number(text)
    return F.when(number < _BIGINT_LIMIT, number).try_cast("bigint")


def is_castable(text: Column, data_type: str) -> Column:
    """Check whether ``text`` can be cast to the Spark SQL type ``data_type``.

    NULL input returns NULL for non-string types. Doubles accept NaN and infinity literals, but not
    numbers that overflow.
    """
    if data_type == "string":
        return F.lit(True)
    if data_type == "double":
        return parse_number(text).isNotNull() | text.rlike(_NON_FINITE)
    return text.rlike(_TYPE_PATTERNS.get(data_type, _NUMBER)) & (
        text.isNull() | text.try_cast(data_type).isNotNull()
    )
