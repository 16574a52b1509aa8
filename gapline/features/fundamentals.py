"""Enrich dated rows with valuations, ratings and undated snapshots.

These tables grow with the number of symbols, so none gets a broadcast hint. All joins are on
``symbol`` and share the same partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.features import inputs
from gapline.functions.numeric import simple_return
from gapline.operators.timeline import asof_join
from gapline.operators.versions import get_latest_records
from gapline.schemas import DCF, RATINGS, SYMBOLS
from gapline.sources.tables import TableSource


def get_dated_valuations(source: TableSource) -> dict[str, DataFrame]:
    """Return the discounted cash flow valuations, keyed by date column name for an as-of join."""
    return {"dcf_date": inputs.select_valuations(source.read(DCF)).drop("loaded_at")}


def get_dated_ratings(source: TableSource) -> dict[str, DataFrame]:
    """Return the ratings, keyed by date column name for an as-of join."""
    return {"ratings_date": inputs.ratings(source.read(RATINGS)).drop("loaded_at")}


def with_snapshots(df: DataFrame, source: TableSource) -> DataFrame:
    """Add the 29 undated features, joining on symbol only."""
    for table in inputs.SNAPSHOTS:
        df = df.join(
            inputs.select_snapshot_features(source.read(table), table), "symbol", "left"
        )
    return df


def with_fundamentals(
    df: DataFrame, source: TableSource, on: str = "date"
) -> DataFrame:
    """Add the valuation and rating as of the day before ``on``, plus the snapshot features."""
    return with_snapshots(
        asof_join(df, get_dated_valuations(source) | get_dated_ratings(source), on=on),
        source,
    )


def with_dcf_upside(df: DataFrame) -> DataFrame:
    """Add ``dcf_to_preclose``, the upside of the DCF valuation relative to the previous close."""
    return df.withColumn(
        "dcf_to_preclose", simple_return(F.col("dcf_value"), F.col("pre_close"))
    )


def get_fundamentals_as_of(source: TableSource, cutoff: dt.date) -> DataFrame:
    """Return every listed symbol with its latest valuation and rating on or before ``cutoff``."""
    result = source.read(SYMBOLS).select("symbol", "name")
    for date_col, history in (
        get_dated_valuations(source) | get_dated_ratings(source)
    ).items():
        result = result.join(
            get_latest_records(
                history.filter(F.col(date_col) <= cutoff), ["symbol"], [date_col]
            ),
            "symbol",
            "left",
        )
    return result
