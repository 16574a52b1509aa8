"""Split events chronologically into train, validation ('bt') and forward ('fw') sets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.config import SplitConfig
from gapline.session import materialize

TRAIN, VALIDATION, FORWARD = SPLITS = ("train", "bt", "fw")


class TooFewDatesError(ValueError):
    """Raised when the events cover too few dates for a meaningful split."""


def event_dates(events: DataFrame) -> list[dt.date]:
    """Collect the sorted distinct event dates. The result size is bounded by the date range, not the row count."""
    return sorted(row.date for row in events.select("date").distinct().collect())


def split_by_date(events: DataFrame, config: SplitConfig = SplitConfig()) -> DataFrame:
    """Add a ``split`` column. Events on the same date share a split, and boundary dates go to the earlier split.

    The events are materialized because both the boundary computation and all downstream steps read them.
    """
    events = materialize(events)
    dates = event_dates(events)
    if len(dates) < config.min_dates:
        raise TooFewDatesError(
            f"A split needs {config.min_dates} distinct event dates, but there are {len(dates)}"
        )
    train_end = dates[int(config.train_fraction * len(dates))]
    validation_end = dates[
        int((config.train_fraction + config.validation_fraction) * len(dates))
    ]
    date = F.col("date")
    split = (
        F.when(date <= train_end, TRAIN)
        .when(date <= validation_end, VALIDATION)
        .otherwise(FORWARD)
    )
    return events.withColumn("split", split)


def only(events: DataFrame, *splits: str) -> DataFrame:
    """Filter ``events`` to the given splits."""
    return events.filter(F.col("split").isin(*splits))
