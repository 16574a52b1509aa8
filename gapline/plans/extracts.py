"""Publish column-pruned, sorted extracts of the seven model inputs for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.features import inputs
from gapline.operators.reshape import union_by_name
from gapline.schemas import DAILY_PRICES, DCF, EARNINGS_CALENDAR, RATINGS, Table
from gapline.sources.store import Store
from gapline.sources.tables import TableSource


def publish_extracts(source: TableSource, target: Store) -> DataFrame:
    """Write each input as ``<table>_extract``, sorted by symbol and date within each file.

    Returns row, null and distinct symbol counts per extract and column, computed from the written files.
    """
    extracts = {
        DAILY_PRICES: inputs.bars(source.read(DAILY_PRICES)),
        EARNINGS_CALENDAR: inputs.reports(source.read(EARNINGS_CALENDAR)),
        DCF: inputs.select_valuations(source.read(DCF)),
        RATINGS: inputs.ratings(source.read(RATINGS)),
        **{
            table: inputs.select_snapshot_features(source.read(table), table)
            for table in inputs.SNAPSHOTS
        },
    }
    extract_tables = {
        table: Table(
            f"{table.name}_extract",
            key=tuple(df.columns[: len(table.key)]),
            columns=dict(df.dtypes),
        )
        for table, df in extracts.items()
    }
    target.replace({extract_tables[table]: df for table, df in extracts.items()})
    return union_by_name(
        _profile_columns(target.read(extract), table.name)
        for table, extract in extract_tables.items()
    )


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Count rows, nulls and distinct symbols per column, pre-aggregating by symbol so that one pass is enough."""
    non_null_counts = (
        F.expr(f"count(`{name}`) AS `filled_{name}`") for name in df.columns
    )
    per_symbol = df.groupBy("symbol").agg(F.count("*").alias("n"), *non_null_counts)
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, zeroifnull(sum(n)) AS n_rows,"
        f" zeroifnull(sum(n - `filled_{name}`)) AS n_null, count_if(`filled_{name}` > 0) AS n_symbols)"
        for name in df.columns
    )
    totals = per_symbol.selectExpr(f"array({stats_sql}) AS lines")
    return totals.select(F.lit(table_name).alias("table_name"), F.inline("lines"))
