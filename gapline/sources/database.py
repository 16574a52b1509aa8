"""Read tables from an existing relational database over JDBC."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gapline.schemas import Table
from gapline.sources.tables import TableSource


@dataclass(frozen=True)
class Database(TableSource):
    """A JDBC source whose ``schema`` contains tables with the declared names and columns.

    Tables with a date key are read in parallel as ``connections`` date range partitions. The bounds do not
    filter: rows before ``first_day`` or in the future are also read. ``options`` are passed to Spark's JDBC reader.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str
    connections: int = 16
    first_day: dt.date = dt.date(2000, 1, 1)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` and cast its columns to their declared types."""
        return table.conform(
            self.spark.read.load(format="jdbc", **self._options(table))
        )

    def _options(self, table: Table) -> dict[str, str]:
        options = {
            "url": self.url,
            "dbtable": f"{self.schema}.{table.name}",
            "fetchsize": "10000",
        }
        if table.date_column:
            options |= {
                "partitionColumn": table.date_column,
                "lowerBound": self.first_day.isoformat(),
                "upperBound": dt.date.today().isoformat(),
                "numPartitions": str(self.connections),
            }
        return {**options, **self.options}
