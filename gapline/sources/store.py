"""A Parquet table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before it writes the new one, and covers only one table. The
loaders must replace five tables atomically and keep the old rows intact after a crash. Every write therefore
goes to a new directory and is committed through a manifest. Committed data is never deleted.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapline.operators.reshape import create_small_dataframe
from gapline.operators.versions import get_latest_records, upsert
from gapline.schemas import Table
from gapline.session import materialize, run_concurrently, scratch_folder
from gapline.sources.files import (
    Manifests,
    StagingFolders,
    list_matching_names,
    qualify_path,
)
from gapline.sources.periods import Period
from gapline.sources.tables import ParquetFolder, TableSource

# Number of same-generation parts that are compacted into one part of the next generation.
COMPACTION_FAN_IN = 8


class Part(NamedTuple):
    """One Parquet directory of a table, unique on the table's key. With ``year``, it is that year's full partition."""

    path: str
    generation: int = 0
    year: int | None = None


Contents = dict[str, list[Part]]


class WriteConflictError(RuntimeError):
    """A concurrent job modified a table written by this transaction. Nothing was committed."""


class Store(TableSource):
    """The tables under ``root``. Jobs may read at any time and write to different tables concurrently."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root)
        self._manifests = Manifests(spark, f"{self.root}/_manifests")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in shared scratch space."""
        return cls(spark, scratch_folder(spark))

    def version(self) -> int:
        """Return the number of commits so far."""
        return self._manifests.version()

    def parts(self, table: Table) -> list[Part]:
        """Return the current parts of ``table``, oldest first."""
        return self._contents(self.version()).get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read the current rows of ``table``. The result is empty if it was never written."""
        return _read_parts(self.spark, table, self.parts(table))

    def read_period(self, table: Table, period: Period) -> DataFrame:
        """Read the current rows within ``period``, with partition pruning for tables partitioned by year."""
        return _read_parts(self.spark, table, self.parts(table), period=period)

    def adopt(self, source: ParquetFolder, tables: Iterable[Table]) -> Store:
        """Initialize ``tables`` from the files of ``source``. The files are never modified, so they are not copied."""
        with self.transaction() as transaction:
            transaction.written = {
                table.name: [Part(qualify_path(self.spark, source.path(table)))]
                for table in tables
            }
        return self

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them atomically. Roll back if the block raises an exception."""
        snapshot = self._contents(self.version())
        staging = StagingFolders(self.spark)
        transaction = Transaction(self.spark, self.root, snapshot, staging)
        try:
            yield transaction
        except Exception:
            staging.discard()
            raise
        if transaction.written:
            self._commit(transaction.written, snapshot)

    def replace(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables in a single commit."""
        with self.transaction() as transaction:
            transaction.replace(tables)

    def _contents(self, version: int) -> Contents:
        manifest = self._manifests.read(version) if version else {}
        return {
            name: [Part(*part) for part in parts] for name, parts in manifest.items()
        }

    def _commit(self, written: Contents, snapshot: Contents) -> None:
        while True:
            version = self.version()
            current = self._contents(version)
            if conflicts := [
                name for name in written if current.get(name) != snapshot.get(name)
            ]:
                raise WriteConflictError(
                    f"Another job changed {conflicts} in {self.root}"
                )
            with suppress(FileExistsError):
                return self._manifests.write(version + 1, current | written)


class Transaction(TableSource):
    """A snapshot of a store, plus uncommitted writes that are not visible to other readers."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        snapshot: Contents,
        staging: StagingFolders,
    ) -> None:
        self._spark = spark
        self._root = root
        self._before = snapshot
        self._staged = staging
        self.written: Contents = {}

    def parts(self, table: Table) -> list[Part]:
        """Return the parts of ``table``, including this transaction's writes."""
        return (self._before | self.written).get(table.name, [])

    def read(self, table: Table, symbols: DataFrame | None = None) -> DataFrame:
        """Read ``table``, including this transaction's writes, optionally filtered to ``symbols``."""
        return _read_parts(self._spark, table, self.parts(table), symbols)

    def read_period(self, table: Table, period: Period) -> DataFrame:
        """Read the rows of ``table`` within ``period``, including this transaction's writes."""
        return _read_parts(self._spark, table, self.parts(table), period=period)

    def replace(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables, writing them concurrently."""
        parts = run_concurrently(
            self._spark, lambda table: self._write(table, tables[table]), tables
        )
        self.written |= {
            table.name: table_parts for table, table_parts in zip(tables, parts)
        }

    def upsert(self, table: Table, updates: DataFrame) -> DataFrame:
        """Update or insert one row per key, and return the full table with each row's ``action``.

        Year partitions without updates are neither read nor rewritten. The new files store ``action`` as an
        extra column, which is not visible when reading with the table's declared schema.
        """
        parts, unchanged_parts, updates = self.parts(table), [], materialize(updates)
        if any(part.year is not None for part in parts):
            updated_years = {
                year
                for (year,) in updates.select(F.year(table.date_column))
                .distinct()
                .collect()
            }
            unchanged_parts = [part for part in parts if part.year not in updated_years]
        existing_rows = _read_parts(
            self._spark, table, [part for part in parts if part not in unchanged_parts]
        )

        audit_table = dataclasses.replace(
            table, columns={**table.columns, "action": "string"}
        )
        rewritten_parts = self._write(
            audit_table, upsert(existing_rows, updates, table.key)
        )
        self.written[table.name] = unchanged_parts + rewritten_parts
        unchanged_rows = _read_parts(self._spark, table, unchanged_parts).withColumn(
            "action", F.lit("kept")
        )
        return _read_parts(self._spark, audit_table, rewritten_parts).unionByName(
            unchanged_rows
        )

    def merge(self, table: Table, versions: DataFrame, unique: bool = False) -> None:
        """Upsert a batch of row versions idempotently, keeping the latest per key by ``table.newest_by``.

        The batch is appended as a new part instead of rewriting the table. Compacting parts of equal
        generation keeps the part count and write amplification logarithmic in the number of batches.

        Set ``unique`` only if the batch has one version per key; it skips the deduplication shuffle.
        """
        if table.yearly or not table.newest_by:
            raise ValueError(
                f"Merging needs a table with newest_by and without year folders, unlike {table.name}"
            )
        latest = (
            versions
            if unique
            else get_latest_records(table.conform(versions), table.key, table.newest_by)
        )
        parts = self.parts(table) + self._write(table, latest)
        while (
            len(parts) >= COMPACTION_FAN_IN
            and parts[-COMPACTION_FAN_IN].generation == parts[-1].generation
        ):
            compacted = _read_parts(self._spark, table, parts[-COMPACTION_FAN_IN:])
            parts[-COMPACTION_FAN_IN:] = self._write(
                table, compacted, parts[-1].generation + 1
            )
        self.written[table.name] = parts

    def _write(self, table: Table, df: DataFrame, generation: int = 0) -> list[Part]:
        path = self._staged.under(f"{self._root}/{table.name}")
        partition_columns = {"year": F.year(table.date_column)} if table.yearly else {}
        partition_columns |= (
            {"bucket": _symbol_bucket(table)} if table.symbol_buckets else {}
        )
        df = table.conform(df).withColumns(partition_columns)
        if table.symbol_buckets:
            df = df.hint("rebalance", "bucket")
        if not table.streamed:
            df = df.sortWithinPartitions(*partition_columns, *table.key)
        df.write.parquet(path, partitionBy=list(partition_columns))
        if not table.yearly:
            return [Part(path, generation)]
        years = sorted(
            int(name.removeprefix("year="))
            for name in list_matching_names(self._spark, path, "year=*")
        )
        return [Part(f"{path}/year={year}", year=year) for year in years]


def _read_parts(
    spark: SparkSession,
    table: Table,
    parts: Sequence[Part],
    symbols: DataFrame | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Read the latest version of each row. Symbols are filtered first because deduplication requires a shuffle."""
    if not parts:
        return create_small_dataframe(spark, [], table.ddl)
    paths = [part.path for part in parts]
    if parts[0].year is None:
        df = spark.read.schema(table.ddl).parquet(*paths, recursiveFileLookup=True)
    else:
        partitioned_df = _scan_years(spark, table, paths)
        df = (
            partitioned_df.filter(period.touches_year(F.col("year")))
            if period
            else partitioned_df
        ).drop("year")
    if period:
        df = df.filter(period.has_day(F.col(table.date_column)))
    if symbols is not None:
        if table.symbol_buckets:
            bucket_ids = [
                str(bucket)
                for (bucket,) in symbols.select(_symbol_bucket(table))
                .distinct()
                .collect()
            ]
            # Files written before the table was bucketed have no bucket in their path and may contain any symbol.
            df = df.filter(
                F.regexp_extract(
                    "_metadata.file_path", r"/bucket=(\d+)/[^/]+$", 1
                ).isin("", *bucket_ids)
            )
        df = df.join(symbols, "symbol", "left_semi")
    return (
        get_latest_records(df, table.key, table.newest_by)
        if table.newest_by and len(parts) > 1
        else df
    )


def _scan_years(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    """Read ``<table>/<write>/year=<n>`` directories as one table with the partition column ``year``.

    After an upsert the partitions come from different writes, which requires ``ignoreInvalidPartitionPaths``.
    """
    read_options = {
        "basePath": paths[0].rsplit("/", 2)[0],
        "ignoreInvalidPartitionPaths": True,
    }
    return (
        spark.read.schema(f"{table.ddl}, year int")
        .options(**read_options)
        .parquet(*paths)
    )


def _symbol_bucket(table: Table) -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(table.symbol_buckets))
