"""Atomic loading of CSV files of any layout and size into a typed table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from gapline.schemas import Table
from gapline.sources.csv_exports import (
    VALIDATION_COLUMNS,
    validate_records,
    cast_valid_records,
)
from gapline.sources.csv_records import RECORD_LINEAGE_COLUMNS, read_records
from gapline.sources.store import Store

log = logging.getLogger(__name__)


class CsvValidationError(ValueError):
    """Validation failed and no table was written. ``first_fault`` holds the first error's location and reason."""

    def __init__(self, n_bad: int, first_fault: Row) -> None:
        super().__init__(
            f"Load refused for {n_bad} faulty records; the first is {first_fault.asDict()}"
        )
        self.n_bad, self.first_fault = n_bad, first_fault


def load_csv_files(
    store: Store, path: str, table_name: str, columns: Mapping[str, str]
) -> DataFrame:
    """Overwrite ``table_name`` with the CSV file or directory at ``path`` and return the written table.

    Fields are matched by position to ``columns``, which maps names to Spark SQL types. Empty fields become NULL, and
    ``RECORD_LINEAGE_COLUMNS`` are added to each row. Records are validated during the write: an unclosed quote, a wrong
    field count or a value that cannot be cast raises ``CsvValidationError`` before anything is committed.
    """
    if reserved := {column.lower() for column in columns} & {
        *RECORD_LINEAGE_COLUMNS,
        *VALIDATION_COLUMNS,
    }:
        raise ValueError(
            f"The loader needs the column names {sorted(reserved)} for itself"
        )
    table = Table(
        table_name,
        key=("file", "record_no"),
        columns={**columns, **RECORD_LINEAGE_COLUMNS},
        streamed=True,
    )
    error = F.when(
        F.col("reason").isNotNull(),
        F.struct(*RECORD_LINEAGE_COLUMNS, "reason", "column_name"),
    )
    observation = Observation()
    validated_df = validate_records(read_records(store.spark, path), columns).observe(
        observation,
        F.count("*").alias("n_records"),
        F.count(error).alias("n_bad"),
        F.min(error).alias("first_fault"),
    )
    with store.transaction() as transaction:
        transaction.replace(
            {table: cast_valid_records(validated_df, columns, *RECORD_LINEAGE_COLUMNS)}
        )
        if (metrics := observation.get).get("n_bad"):
            raise CsvValidationError(metrics["n_bad"], metrics["first_fault"])
    log.info("Loaded %d records into %s", metrics.get("n_records", 0), table_name)
    return store.read(table)
