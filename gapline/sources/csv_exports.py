"""Parse and validate the vendor's fundamentals CSV exports, from files or a table of raw lines.

Fields map to table columns by position and are first read as strings. This lets an invalid record
be reported with its reason and column instead of failing the job or being partially loaded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.functions.parsing import is_castable
from gapline.schemas import Table
from gapline.sources.csv_records import read_records

# Columns that a validated record has in addition to its CSV fields.
VALIDATION_COLUMNS = ("line", "reason", "column_name")

_CORRUPT_RECORD_COLUMN = "_misshapen"
# Without charToEscapeQuoteEscaping, the parser would treat NUL as an escape character and drop it.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def file_name(table: Table) -> str:
    """Return the name of the source CSV file for ``table``."""
    return f"{table.name}.csv"


def get_field_types(table: Table) -> dict[str, str]:
    """Return the names and types of the fields in ``table``'s CSV file."""
    return {name: dtype for name, dtype in table.columns.items() if name != "loaded_at"}


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header of each part file from the raw lines."""
    return lines.filter(F.col("line_no") != 1)


def parse_csv_line(*names: str) -> Column:
    """Return a generator expression that parses the leading fields of ``line`` into string columns ``names``.

    Empty fields become NULL.
    """
    return F.inline(
        F.array(F.from_csv("line", _build_string_schema(*names), _CSV_OPTIONS))
    )


def validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Validate the raw data lines of ``table``'s file, adding string fields, ``reason`` and ``column_name``."""
    return validate_records(
        drop_header_lines(lines).filter(F.col("file_name") == file_name(table)),
        get_field_types(table),
        table.key,
    )


def validate_file(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file or a directory of part files and apply the same checks as ``validate_lines``."""
    return validate_records(
        read_records(spark, path), get_field_types(table), table.key
    )


def validate_records(
    records: DataFrame, columns: Mapping[str, str], key: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``line`` into string ``columns`` and add its first validation error and leftmost failing column.

    ``reason`` is 'unclosed_quote', 'field_count', 'bad_value' or 'empty_key', or NULL for a valid record.
    """
    names = list(columns)
    dtypes = list(columns.values())

    def is_valid_field(value: Column, field_type: Column) -> Column:
        return F.coalesce(
            *(
                F.when(field_type == dtype, is_castable(value, dtype))
                for dtype in dict.fromkeys(dtypes)
            )
        )

    raw_values = F.array(*(f"`{name}`" for name in names))
    first_invalid_pos = F.array_position(
        F.zip_with(raw_values, F.lit(dtypes), is_valid_field), False
    )
    invalid_column = F.get(F.lit(names), first_invalid_pos.cast("int") - 1)
    null_key_column = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in key), F.lit(None)
    )
    is_malformed = F.col(_CORRUPT_RECORD_COLUMN).isNotNull() | (
        (F.col("line") == "") & (len(names) > 1)
    )
    reason = (
        F.when(F.col("line").isNull(), "unclosed_quote")
        .when(is_malformed, "field_count")
        .when(invalid_column.isNotNull(), "bad_value")
        .when(null_key_column.isNotNull(), "empty_key")
    )
    errors = {
        "reason": reason,
        "column_name": F.when(
            ~is_malformed, F.coalesce(invalid_column, null_key_column)
        ),
    }
    return (
        records.select("*", parse_csv_line(*names, _CORRUPT_RECORD_COLUMN))
        .withColumns(errors)
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def get_valid_records(
    validated_df: DataFrame, table: Table, *passthrough_cols: str
) -> DataFrame:
    """Apply ``cast_valid_records`` with the field types of ``table``'s CSV file."""
    return cast_valid_records(validated_df, get_field_types(table), *passthrough_cols)


def cast_valid_records(
    validated_df: DataFrame, columns: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Return the valid records, with ``passthrough_cols`` followed by the fields cast to their types."""
    cast_exprs = (
        f"try_cast(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return validated_df.filter(F.col("reason").isNull()).selectExpr(
        *passthrough_cols, *cast_exprs
    )


def _build_string_schema(*names: str) -> str:
    return ", ".join(f"`{name}` string" for name in names)
