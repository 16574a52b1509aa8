"""Read-only table sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.schemas import Table
from gapline.sources.periods import Period


class TableSource(Protocol):
    """Interface for reading tables with their declared schema from a directory, store or database."""

    def read(self, table: Table) -> DataFrame:
        """Read the current rows of ``table``."""

    def read_period(self, table: Table, period: Period) -> DataFrame:
        """Read the rows whose date column is within ``period``. Date-partitioned sources can prune partitions."""
        return self.read(table).filter(period.has_day(F.col(table.date_column)))


@dataclass(frozen=True)
class ParquetFolder(TableSource):
    """A folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        """Return the path of ``table``."""
        return f"{self.root}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with an explicit schema to avoid a schema inference job."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table, max_files_per_batch: int = 1000) -> DataFrame:
        """Read ``table`` as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFilesPerTrigger", max_files_per_batch
        )
        # The file stream source rejects a single-file path, but accepts a glob matching a file or a directory.
        return reader.parquet(f"{self.root}/{{{table.name}.parquet}}")


@dataclass(frozen=True, eq=False)
class SymbolSubset(TableSource):
    """A view of another source, filtered to ``symbols``."""

    source: TableSource
    symbols: DataFrame

    def read(self, table: Table) -> DataFrame:
        """Read the rows of ``table`` for the selected symbols."""
        return self.source.read(table).join(self.symbols, "symbol", "left_semi")

    def read_period(self, table: Table, period: Period) -> DataFrame:
        """Read the rows of ``table`` for the selected symbols within ``period``."""
        return self.source.read_period(table, period).join(
            self.symbols, "symbol", "left_semi"
        )


@dataclass(frozen=True, eq=False)
class OverlaySource(TableSource):
    """A view of another source, with some of its tables overridden by DataFrames."""

    source: TableSource
    tables: Mapping[Table, DataFrame]

    def read(self, table: Table) -> DataFrame:
        """Return the override for ``table``, falling back to the underlying source."""
        return self.tables[table] if table in self.tables else self.source.read(table)

    def read_period(self, table: Table, period: Period) -> DataFrame:
        """Read the rows within ``period`` from the override, falling back to the underlying source."""
        return (
            super().read_period(table, period)
            if table in self.tables
            else self.source.read_period(table, period)
        )
