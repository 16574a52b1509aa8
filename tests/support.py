"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import io
import json
import threading
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gapline import schemas
from gapline.schemas import Table
from gapline.sources.tables import ParquetFolder

ALL_TABLES = (*schemas.STORED_TABLES, *schemas.RAW_TABLES, *schemas.PUBLICATION_TABLES)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.MONEY: pa.decimal128(38, 6),
}

Record = dict[str, Any]

# Guard stdout redirection, since sys.stdout is shared by all threads.
_CAPTURING = threading.Lock()


def day(number: int) -> dt.date:
    """Return the date ``number`` days after 2024-01-01."""
    return dt.date(2024, 1, 1) + dt.timedelta(days=number)


def moment(minutes: int = 0) -> dt.datetime:
    """Return the timestamp ``minutes`` minutes after 2025-01-01 00:00."""
    return dt.datetime(2025, 1, 1) + dt.timedelta(minutes=minutes)


def bar(symbol: str, number: int, close: float | None = 100.0, **values: Any) -> Record:
    """Build a daily bar for ``day(number)`` whose OHLC prices all default to ``close``."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {
        "symbol": symbol,
        "date": day(number),
        **prices,
        "volume": 1000,
        "loaded_at": moment(),
        **values,
    }


def make_feed_record(
    feed_id: int, symbol: str, number: int, close: float | None = 100.0, **values: Any
) -> Record:
    """Build a price feed record for one version of a bar. By default, ``loaded_at`` increases with ``feed_id``."""
    return bar(
        symbol,
        number,
        close,
        **{"feed_id": feed_id, "loaded_at": moment(feed_id), **values},
    )


def make_report(
    symbol: str, number: int, eps: float | None = 1.1, **values: Any
) -> Record:
    """Build an earnings report for ``day(number)``."""
    financials = {
        "eps_actual": eps,
        "eps_estimated": 1.0,
        "revenue_actual": 105.0,
        "revenue_estimated": 100.0,
    }
    return {
        "symbol": symbol,
        "report_date": day(number),
        **financials,
        "loaded_at": moment(),
        **values,
    }


def make_request(
    request_id: int, symbol: str | None, number: int | None, **overrides: Any
) -> Record:
    """Build a scoring request for ``day(number)``."""
    date = None if number is None else day(number)
    return {
        "request_id": request_id,
        "symbol": symbol,
        "date": date,
        "requested_at": moment(),
        **overrides,
    }


def make_response(
    response_id: int, endpoint: str, symbol: str | None, body: Any, **values: Any
) -> Record:
    """Build a successful vendor API response. A list or dict body is serialized as JSON."""
    text = json.dumps(body) if isinstance(body, list | dict) else body
    response = {
        "response_id": response_id,
        "endpoint": endpoint,
        "symbol": symbol,
        "status": 200,
        "body": text,
    }
    return {**response, "fetched_at": moment(response_id), **values}


def write_records(path: Path, table: Table, records: Iterable[Record]) -> None:
    """Write one Parquet file with the schema of ``table``. Columns that a record omits are NULL."""
    money_cols = [
        name for name, dtype in table.columns.items() if dtype == schemas.MONEY
    ]
    rows = [
        record | {name: Decimal(record[name]) for name in money_cols if name in record}
        for record in records
    ]
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_folder(
    spark: SparkSession, root: Path, tables: Mapping[str, Iterable[Record]]
) -> ParquetFolder:
    """Create a Parquet data folder with the given records. All other tables are written empty."""
    assert tables.keys() <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        write_records(
            root / f"{table.name}.parquet" / "part-0.parquet",
            table,
            tables.get(table.name, ()),
        )
    return ParquetFolder(spark, str(root))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or tuple(df.columns)
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def collect_rounded_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Like ``collect_rows``, but round doubles to nine decimal places to compare with hand-computed values."""
    rows = collect_rows(df, *columns)
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def collect_column(df: DataFrame, column: str, by: str = "date") -> list:
    """Collect the values of ``column``, ordered by the ``by`` column."""
    return [row[column] for row in df.orderBy(by).select(column).collect()]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance; NULL and NaN are distinct."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    non_float_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in non_float_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        if name in non_float_cols:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
        else:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"NULLs of {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    with _CAPTURING, redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written by all exchanges when ``df`` was collected."""

    def sum_records_written(node: Any) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_records_written(df._jdf.queryExecution().executedPlan())


def auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
