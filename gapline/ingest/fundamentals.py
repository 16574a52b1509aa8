"""Pre-load validation and derived views for the fundamentals exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapline.functions.numeric import finite
from gapline.operators.reshape import union_by_name, to_long
from gapline.operators.versions import get_latest_records
from gapline.schemas import DCF, FUNDAMENTALS, RATINGS, Table
from gapline.sources.csv_exports import (
    validate_lines,
    drop_header_lines,
    get_field_types,
    file_name,
    get_valid_records,
    parse_csv_line,
)
from gapline.sources.tables import TableSource

LINEAGE_COLUMNS = ("file_id", "line_no", "export_date")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return every raw line that would abort a load, with its ``reason`` and ``column_name``."""
    columns = (*LINEAGE_COLUMNS, "file_name", "reason", "column_name", "line")
    return union_by_name(
        validate_lines(lines, table).select(*columns) for table in FUNDAMENTALS
    ).dropna(subset="reason")


def find_key_violations(lines: DataFrame) -> DataFrame:
    """Find empty and duplicate keys within each file of each export, comparing keys as strings."""
    has_date_column = F.col("file_name").isin(
        [file_name(table) for table in FUNDAMENTALS if table.date_column]
    )
    keys = (
        drop_header_lines(lines)
        .filter(F.col("line") != "")
        .select("export_date", "file_name", parse_csv_line("symbol", "date_text"))
        .withColumn("date_text", F.when(has_date_column, F.col("date_text")))
        .fillna("", ["symbol", "date_text"])
    )
    is_empty = (F.col("symbol") == "") | (has_date_column & (F.col("date_text") == ""))
    violation = F.when(is_empty, "empty_key").when(F.count("*") > 1, "repeated_key")
    key_counts = keys.groupBy(keys.columns).agg(
        violation.alias("violation"), F.count("*").alias("n_lines")
    )
    return key_counts.dropna(subset="violation")


def unpivot_metrics(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Unpivot the valid lines of wide, all-numeric files to one row per line and ``metric``."""
    metadata_columns = (*LINEAGE_COLUMNS, "file_name")

    def unpivot_table(table: Table) -> DataFrame:
        metrics = [name for name in get_field_types(table) if name not in table.key]
        return to_long(
            get_valid_records(validate_lines(lines, table), table, *metadata_columns),
            (*metadata_columns, *table.key),
            metrics,
            "metric",
        )

    return union_by_name(map(unpivot_table, tables)).withColumn(
        "value", finite("value")
    )


def unpivot_stored_tables(source: TableSource) -> DataFrame:
    """Unpivot the non-key columns of the five fundamentals tables into ``text_value`` or ``number_value``."""

    def unpivot_table(table: Table) -> DataFrame:
        struct_exprs = ", ".join(
            f"struct('{name}' AS column_name, string({name if data_type == 'string' else 'NULL'}) AS text_value,"
            f" double({'NULL' if data_type == 'string' else name}) AS number_value)"
            for name, data_type in get_field_types(table).items()
            if name not in table.key
        )
        date_text = (
            F.col(table.date_column).cast("string") if table.date_column else F.lit("")
        )
        key_columns = (
            F.lit(table.name).alias("table_name"),
            "symbol",
            date_text.alias("date_text"),
        )
        return source.read(table).select(
            *key_columns, F.inline(F.expr(f"array({struct_exprs})"))
        )

    return union_by_name(map(unpivot_table, FUNDAMENTALS))


def get_latest_versions(
    stored: DataFrame, lines: DataFrame, table: Table, version_col: str
) -> DataFrame:
    """Return the latest record per key across stored rows and valid export lines, with its date in ``version_col``.

    Stored rows have no ``file_id``, so export lines take precedence on ties.
    """
    exported = get_valid_records(
        validate_lines(lines, table), table, *LINEAGE_COLUMNS
    ).withColumnRenamed("export_date", version_col)
    existing = stored.select(
        *get_field_types(table), F.col("loaded_at").cast("date").alias(version_col)
    )
    latest = get_latest_records(
        union_by_name([exported, existing]),
        table.key,
        [version_col, "file_id", "line_no"],
    ).drop("file_id", "line_no")
    return latest.withColumns(
        {
            name: finite(name)
            for name, data_type in get_field_types(table).items()
            if data_type == "double"
        }
    )


def get_latest_dated_fundamentals(source: TableSource, lines: DataFrame) -> DataFrame:
    """Full outer join the latest valuations and ratings on symbol and date."""
    valuations = get_latest_versions(source.read(DCF), lines, DCF, "dcf_version")
    ratings = get_latest_versions(
        source.read(RATINGS), lines, RATINGS, "rating_version"
    )
    return valuations.join(ratings, ["symbol", "date"], "full")
