"""Load the five fundamentals tables atomically from a CSV export.

An export is accepted when all five files are present and contain no invalid records or duplicate keys. It then
replaces all five tables in one commit. A rejected export changes nothing.

Every record is parsed once. Invalid records are counted while the valid ones are staged, and duplicate keys
are then counted from the key columns of the staged files.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gapline.ingest.fundamentals import LINEAGE_COLUMNS, find_invalid_lines
from gapline.operators.reshape import create_small_dataframe
from gapline.plans.load import audit_table_keys, get_load_timestamp
from gapline.schemas import FUNDAMENTALS, Table
from gapline.session import run_concurrently
from gapline.sources.csv_exports import (
    validate_file,
    validate_lines,
    file_name,
    get_valid_records,
)
from gapline.sources.files import exists
from gapline.sources.store import Store

log = logging.getLogger(__name__)

QUARANTINE = Table(
    name="quarantined_lines",
    key=("file_id", "line_no"),
    columns={
        "file_id": "bigint",
        "line_no": "int",
        "export_date": "date",
        "file_name": "string",
        "reason": "string",
        "column_name": "string",
        "line": "string",
    },
)

_REPORT_SCHEMA = (
    "export_date date, table_name string, file_present boolean, n_lines bigint, n_bad bigint, n_repeated bigint,"
    " accepted boolean, rows_after bigint"
)


class FileValidationResult(NamedTuple):
    """Validation result for one file of an export."""

    table_name: str
    file_present: bool
    n_lines: int = 0
    n_bad: int = 0
    n_repeated: int = 0

    @property
    def passed(self) -> bool:
        """Whether the file is present and has no invalid records or duplicate keys."""
        return self.file_present and not self.n_bad and not self.n_repeated


class ExportValidationError(ValueError):
    """Raised when an export fails validation. No table is modified."""

    def __init__(self, checks: list[FileValidationResult]) -> None:
        super().__init__(
            f"Export refused: {[check for check in checks if not check.passed]}"
        )
        self.checks = checks


def load_export_folder(store: Store, folder: str) -> list[FileValidationResult]:
    """Load the five CSV files in ``folder``, or raise ``ExportValidationError`` if they fail validation."""
    paths = {table: f"{folder}/{file_name(table)}" for table in FUNDAMENTALS}
    present_tables = [
        table for table, path in paths.items() if exists(store.spark, path)
    ]
    validated = run_concurrently(
        store.spark,
        lambda table: validate_file(store.spark, paths[table], table),
        present_tables,
    )
    return _load_export(store, dict(zip(present_tables, validated)))


def load_landed_exports(store: Store, lines: DataFrame) -> DataFrame:
    """Load all exports from a table of landed lines in date order, and return a validation report per file.

    ``rows_after`` is the table's row count after each export is processed.
    """
    validated = {table: validate_lines(lines, table) for table in FUNDAMENTALS}
    known_file = F.when(
        F.col("file_name").isin([file_name(table) for table in FUNDAMENTALS]),
        F.col("file_name"),
    )
    report, row_counts = [], None
    for export_date, files in sorted(
        lines.groupBy("export_date").agg(F.collect_set(known_file)).collect()
    ):
        is_current_export = F.col("export_date") == export_date
        export_dfs = {
            table: df.filter(is_current_export)
            for table, df in validated.items()
            if file_name(table) in files
        }
        try:
            checks, accepted = _load_export(store, export_dfs), True
        except ExportValidationError as exc:
            log.warning("%s: %s", export_date, exc)
            checks, accepted = exc.checks, False
        if accepted or row_counts is None:
            row_counts = run_concurrently(
                store.spark, lambda table: store.read(table).count(), FUNDAMENTALS
            )
        report += [
            (export_date, *check, accepted, row_count)
            for check, row_count in zip(checks, row_counts)
        ]
    return create_small_dataframe(store.spark, report, _REPORT_SCHEMA)


def read_landed_file(lines: DataFrame, table: Table) -> tuple[DataFrame, int]:
    """Return the valid lines for ``table`` across all exports as typed rows, and the number of rejected lines."""
    validated = validate_lines(lines, table)
    n_rejected = validated.dropna(subset="reason").count()
    log.log(
        logging.WARNING if n_rejected else logging.INFO,
        "Refused %d lines of %s",
        n_rejected,
        file_name(table),
    )
    return get_valid_records(validated, table, *LINEAGE_COLUMNS), n_rejected


def quarantine_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Overwrite the quarantine table with the lines that would abort a load, and return it."""
    store.replace({QUARANTINE: find_invalid_lines(lines)})
    return store.read(QUARANTINE)


def _load_export(
    store: Store, validated: Mapping[Table, DataFrame]
) -> list[FileValidationResult]:
    """Stage an export's valid records, and commit only if all five files pass validation."""
    now = get_load_timestamp()
    observations = {table: Observation() for table in validated}

    def observe_and_filter(table: Table) -> DataFrame:
        counts = F.count("*").alias("n_lines"), F.count("reason").alias("n_bad")
        return get_valid_records(
            validated[table].observe(observations[table], *counts), table
        ).withColumn("loaded_at", now)

    with store.transaction() as transaction:
        transaction.replace({table: observe_and_filter(table) for table in validated})
        key_audit = (
            audit_table_keys(transaction, validated).collect() if validated else []
        )
        duplicate_counts = {row.table_name: row.n_repeated for row in key_audit}
        checks_by_table = {
            table: FileValidationResult(
                table.name,
                True,
                **observation.get,
                n_repeated=duplicate_counts.get(table.name, 0),
            )
            for table, observation in observations.items()
        }
        checks = [
            checks_by_table.get(table, FileValidationResult(table.name, False))
            for table in FUNDAMENTALS
        ]
        if not all(check.passed for check in checks):
            raise ExportValidationError(checks)
    return checks
