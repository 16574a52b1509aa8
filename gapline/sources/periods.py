"""Date range filters for partition pruning and data skipping."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limits the size of the filter. Beyond this count, the closest ranges are merged and the gaps between them are read.
MAX_RANGES = 16


@dataclass(frozen=True)
class Period:
    """A set of inclusive date ranges, expressed as days since 1970-01-01."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def around(
        cls, df: DataFrame, column: str, days_before: int, days_after: int
    ) -> Period:
        """Build a period covering ``days_before`` and ``days_after`` around every date in ``column``.

        Collects one row per time window to the driver, regardless of the input row count.
        """
        day = F.unix_date(column)
        window_days = days_before + days_after + 1
        extents = (
            df.dropna(subset=column)
            .groupBy(F.floor(day / window_days))
            .agg(F.min(day), F.max(day))
            .collect()
        )
        ranges = [
            (first - days_before, last + days_after)
            for _, first, last in sorted(extents)
        ]
        if not ranges:
            return cls(())
        gaps = [
            (end, start) for (_, end), (start, _) in pairwise(ranges) if start > end + 1
        ]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
        )
        bounds = [
            ranges[0][0],
            *(bound for gap in largest_gaps for bound in gap),
            ranges[-1][1],
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    def has_day(self, date: Column) -> Column:
        """Return a predicate that is true when ``date`` falls within any range."""
        return self._holds(date, lambda bound: bound)

    def touches_year(self, year: Column) -> Column:
        """Return a predicate that is true when ``year`` overlaps any range."""
        return self._holds(year, F.year)

    def _holds(self, value: Column, to_unit: Callable[[Column], Column]) -> Column:
        predicates = (
            value.between(
                *(to_unit(F.date_from_unix_date(F.lit(day))) for day in bounds)
            )
            for bounds in self.ranges
        )
        return reduce(operator.or_, predicates, F.lit(False))
