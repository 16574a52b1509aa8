"""Aggregate expressions that return NULL when undefined, instead of failing or returning floating-point noise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapline.functions.numeric import clip


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring rows where it is NULL."""
    return F.avg(condition.cast("double"))


def varies(value: Column) -> Column:
    """Return whether there are at least two distinct values. Unlike a variance check, this has no rounding error."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over rows where both values are non-NULL, or NULL if either is constant."""
    both_non_null = x.isNotNull() & y.isNotNull()
    x = F.when(both_non_null, x)
    y = F.when(both_non_null, y)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), clip(coefficient, 1.0))
