"""ANSI-safe arithmetic helpers that represent all missing values as NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIVISION_FLOOR = 1e-6


def finite(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN and +/-infinity with NULL. Spark orders NaN above infinity."""
    return F.expr(
        f"if(abs(double(`{column}`)) < double('Infinity'), double(`{column}`), NULL)"
    )


def non_negligible(value: Column) -> Column:
    """Return ``value``, or NULL if it is too close to zero to use as a divisor."""
    return F.when(F.abs(value) >= DIVISION_FLOOR, value)


def safe_div(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning NULL if the denominator is near zero."""
    return numerator / non_negligible(denominator)


def clip(value: Column, bound: float) -> Column:
    """Clip ``value`` to ``[-bound, bound]``. Unlike ``least`` and ``greatest``, this propagates NULL."""
    return F.when(value < -bound, -bound).when(value > bound, bound).otherwise(value)


def simple_return(value: Column, base: Column) -> Column:
    """Return ``value / base - 1``, or NULL if ``base`` is zero."""
    return F.try_divide(value, base) - 1


def clipped_return(value: Column, base: Column, bound: float) -> Column:
    """Compute the clipped simple return. Any change from a zero base saturates at the signed bound."""
    zero_base_return = F.when(value != 0, F.signum(value) * bound)
    return F.when(base == 0, zero_base_return).otherwise(
        clip(simple_return(value, base), bound)
    )


def relative_change(value: Column, base: Column, bound: float) -> Column:
    """Compute the clipped change relative to ``|base|``, so that a smaller loss counts as a gain."""
    return clip(safe_div(value - base, F.abs(base)), bound)


def signed_log1p(value: Column) -> Column:
    """Apply ``log1p`` to the absolute value, preserving the sign."""
    return F.signum(value) * F.log1p(F.abs(value))


def positive_flag(value: Column) -> Column:
    """Return 1 if ``value`` is positive and 0 otherwise, including for NULL."""
    return F.when(value > 0, 1).otherwise(0)


def sigmoid(log_odds: Column) -> Column:
    """Convert ``log_odds`` to a probability."""
    return 1 / (1 + F.exp(-log_odds))
