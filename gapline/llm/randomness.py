"""Statistical tests for whether a token could have been drawn at random from its alphabet."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# Alphabets used to encode secret keys, smallest first, each split into its character classes.
ENCODINGS = {
    "hex": (_DIGITS, "abcdef"),
    "upper hex": (_DIGITS, "ABCDEF"),
    "base32": (_UPPER, "234567"),
    "base36": (_DIGITS, _LOWER),
    "upper base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_UPPER, _LOWER, _DIGITS, "+/"),
    "base64url": (_UPPER, _LOWER, _DIGITS, "-_"),
}
_ALPHABETS = {name: frozenset("".join(classes)) for name, classes in ENCODINGS.items()}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers ``token``, if any.

    A token must mix at least two of digits, lowercase and uppercase; otherwise it is treated as a word or
    number and the result is ``None``.
    """
    characters = set(token)
    if (
        sum(
            not characters.isdisjoint(char_class)
            for char_class in (_DIGITS, _LOWER, _UPPER)
        )
        < 2
    ):
        return None
    return next(
        (name for name, alphabet in _ALPHABETS.items() if characters <= alphabet), None
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the Sidak-corrected minimum p-value across tests of the hypothesis that ``token`` is random.

    Uniformity is tested both per symbol and per character class, because a short token has too few characters
    to reveal a skewed symbol distribution, but enough to show that it lacks digits or uppercase letters.
    """
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    counts = Counter(token)
    values = [alphabet.index(character) for character in token]
    class_counts = [
        sum(counts[symbol] for symbol in char_class) for char_class in char_classes
    ]
    p_values = (
        uniformity_p_value(
            [counts[symbol] for symbol in alphabet], [1] * len(alphabet)
        ),
        uniformity_p_value(
            class_counts, [len(char_class) for char_class in char_classes]
        ),
        runs_p_value([2 * value >= len(alphabet) for value in values]),
        serial_correlation_p_value(values),
    )
    return 1 - (1 - min(p_values)) ** len(p_values)


def uniformity_p_value(counts: Sequence[int], cell_sizes: Sequence[int]) -> float:
    """Return the p-value of Pearson's chi-squared test that ``counts`` are proportional to ``cell_sizes``."""
    mean_count = sum(counts) / sum(cell_sizes)
    statistic = sum(
        (count - size * mean_count) ** 2 / (size * mean_count)
        for count, size in zip(counts, cell_sizes)
    )
    return chi_squared_tail(statistic, len(counts) - 1)


def runs_p_value(values: Sequence[bool]) -> float:
    """Return the two-sided p-value of the Wald-Wolfowitz runs test."""
    n_total, n_true = len(values), sum(values)
    mean = 2 * n_true * (n_total - n_true) / n_total + 1
    if mean <= 2:
        return min(1.0, 0.5 ** (n_total - 1))
    n_runs = 1 + sum(left != right for left, right in pairwise(values))
    return _two_sided_normal_p_value(
        (n_runs - mean) / math.sqrt((mean - 1) * (mean - 2) / (n_total - 1))
    )


def serial_correlation_p_value(values: Sequence[int]) -> float:
    """Return the two-sided p-value of the lag-1 autocorrelation, or 0 if all values are equal."""
    mean = sum(values) / len(values)
    deviations = [value - mean for value in values]
    if not (sum_of_squares := sum(deviation**2 for deviation in deviations)):
        return 0.0
    correlation = (
        sum(left * right for left, right in pairwise(deviations)) / sum_of_squares
    )
    return _two_sided_normal_p_value(
        (correlation + 1 / len(values)) * math.sqrt(len(values))
    )


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function at ``statistic``, using the finite series for integer ``dof``."""
    if statistic <= 0:
        return 1.0
    half_statistic = statistic / 2
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_statistic)))


def _two_sided_normal_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
