"""Snapshots of the model input tables, bucketed by symbol and registered in the session catalog.

Every feature window and join is keyed on the symbol. When tables share the same bucketing, Spark knows
that each symbol's rows are already co-located, so the data is shuffled once when the snapshot is written
rather than in every job that builds features from it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gapline.schemas import (
    DAILY_PRICES,
    EARNINGS_CALENDAR,
    FUNDAMENTALS,
    STORED_TABLES,
    Table,
)
from gapline.session import run_concurrently
from gapline.sources.files import Manifests, qualify_path
from gapline.sources.tables import TableSource

MODEL_INPUTS = (DAILY_PRICES, EARNINGS_CALENDAR, *FUNDAMENTALS)


@dataclass(frozen=True)
class BucketedTables(TableSource):
    """A published snapshot of bucketed tables, also queryable in SQL as ``<database>.<table>``."""

    spark: SparkSession
    database: str

    @classmethod
    def publish(
        cls,
        spark: SparkSession,
        source: TableSource,
        folder: str,
        n_buckets: int | None = None,
        tables: Sequence[Table] = MODEL_INPUTS,
    ) -> BucketedTables:
        """Write a new snapshot of ``tables`` to ``folder``. Readers see the previous one until it is committed.

        Each bucket is one sorted file per table and one task in every job that reads the snapshot, so
        ``n_buckets`` defaults to ``spark.sql.shuffle.partitions``.
        """
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        snapshot = cls(spark, f"gapline_{uuid.uuid4().hex}")
        location = snapshot._create_database(folder)

        def write_table(table: Table) -> None:
            writer = (
                table.conform(source.read(table)).repartition(n_buckets, "symbol").write
            )
            bucketed_writer = writer.bucketBy(n_buckets, "symbol").sortBy(*table.key)
            bucketed_writer.saveAsTable(
                snapshot._name(table), "parquet", path=f"{location}/{table.name}"
            )

        run_concurrently(spark, write_table, tables)
        log = Manifests(spark, folder)
        names = [table.name for table in tables]
        log.write(
            log.version() + 1,
            {"database": snapshot.database, "n_buckets": n_buckets, "tables": names},
        )
        return snapshot

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> BucketedTables:
        """Open the latest snapshot in ``folder``, registering its tables in the session catalog if needed."""
        log = Manifests(spark, folder)
        if not (version := log.version()):
            raise FileNotFoundError(
                f"No bucketed tables have been published to {folder}"
            )
        manifest = log.read(version)
        snapshot = cls(spark, manifest["database"])
        location = snapshot._create_database(folder)
        for table in (
            table for table in STORED_TABLES if table.name in manifest["tables"]
        ):
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.ddl}) USING parquet CLUSTERED BY (symbol)"
                f" SORTED BY ({', '.join(table.key)}) INTO {manifest['n_buckets']:d} BUCKETS LOCATION :path",
                {"name": snapshot._name(table), "path": f"{location}/{table.name}"},
            )
        return snapshot

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` from the snapshot.

        A union preserves bucketing only if its inputs' symbol columns are identical apart from their values.
        Attaching metadata creates a new column attribute without the table qualifier.
        """
        return self.spark.table(self._name(table)).withMetadata(
            "symbol", {"bucketed": True}
        )

    def _name(self, table: Table) -> str:
        return f"{self.database}.{table.name}"

    def _create_database(self, folder: str) -> str:
        location = f"{qualify_path(self.spark, folder)}/{self.database}"
        sql_params = {"name": self.database, "path": location}
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", sql_params
        )
        return location
