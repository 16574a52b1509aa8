"""Test table publishing: atomic commits, concurrent writers and incremental merges."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from gapline.plans.load import import_tables, upsert_prices
from gapline.schemas import DAILY_PRICES, PRICE_FEED, SYMBOLS, Table
from gapline.session import run_concurrently
from gapline.sources.database import Database
from gapline.sources.store import COMPACTION_FAN_IN, Store, WriteConflictError
from tests.support import bar, collect_column, make_feed_record, collect_rows

LEFT, RIGHT = (Table(name, ("id",), {"id": "bigint"}) for name in ("left", "right"))
VERSIONED = Table(
    "versioned", ("id",), {"id": "bigint", "version": "int"}, newest_by=("version",)
)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(DAILY_PRICES).count() == 0
    assert dict(store.read(DAILY_PRICES).dtypes) == DAILY_PRICES.columns


def test_failed_write_leaves_all_tables_unchanged(spark, store):
    store.replace({LEFT: spark.range(1), RIGHT: spark.range(2)})
    failing_df = spark.range(5).select(
        F.when(F.col("id") < 4, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        store.replace({LEFT: spark.range(7), RIGHT: failing_df})
    reopened = Store(spark, store.root)
    assert (reopened.read(LEFT).count(), reopened.read(RIGHT).count()) == (1, 2)


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, store):
    store.replace({LEFT: spark.range(2)})
    snapshot_df = store.read(LEFT)
    store.replace({LEFT: snapshot_df.selectExpr("id + 10 AS id")})
    assert collect_rows(store.read(LEFT)) == [(10,), (11,)]
    assert collect_rows(snapshot_df) == [(0,), (1,)]


def test_concurrent_writes_to_different_tables_all_commit(spark, store):
    tables = [Table(f"table_{index}", ("id",), {"id": "bigint"}) for index in range(6)]
    run_concurrently(
        spark, lambda table: store.replace({table: spark.range(3)}), tables
    )
    assert store.version() == 6
    assert all(store.parts(table) for table in tables)


def test_concurrent_writes_to_same_table_conflict_on_second_commit(spark, store):
    with pytest.raises(WriteConflictError), store.transaction() as transaction:
        transaction.replace({LEFT: spark.range(1)})
        store.replace({LEFT: spark.range(2)})
    assert store.read(LEFT).count() == 2


def test_merged_batches_are_compacted_without_full_rewrite(spark, store):
    latest_versions = {}
    for batch, version in enumerate([5, 3, 9, 1, 9, 2, 7, 4, 8, 0]):
        with store.transaction() as transaction:
            transaction.merge(
                VERSIONED,
                spark.range(batch, batch + 3).withColumn("version", F.lit(version)),
            )
        latest_versions |= {
            key: max(version, latest_versions.get(key, 0))
            for key in range(batch, batch + 3)
        }
    assert collect_rows(store.read(VERSIONED)) == sorted(latest_versions.items())
    assert [part.generation for part in store.parts(VERSIONED)] == [1] + [0] * (
        10 - COMPACTION_FAN_IN
    )


def test_upsert_rewrites_only_affected_year_partitions(folder, store):
    store.replace(
        {
            DAILY_PRICES: folder(
                daily_prices=[bar("A", -5), bar("A", 5), bar("A", 400)]
            ).read(DAILY_PRICES)
        }
    )
    upsert_prices(
        store, folder(price_feed=[make_feed_record(1, "A", -5, 1.0)]).read(PRICE_FEED)
    )
    parts_before = store.parts(DAILY_PRICES)
    merged_df = upsert_prices(
        store,
        folder(
            price_feed=[make_feed_record(2, "A", 5, 2.0), make_feed_record(3, "A", 800)]
        ).read(PRICE_FEED),
    )
    assert [
        part.year for part in store.parts(DAILY_PRICES) if part in parts_before
    ] == [2025, 2023]
    assert collect_column(merged_df, "action") == [
        "kept",
        "updated",
        "kept",
        "inserted",
    ]
    assert collect_column(store.read(DAILY_PRICES), "close") == [1.0, 2.0, 100.0, 100.0]


def test_import_rejects_duplicate_keys(folder, store):
    import_tables(store, folder(daily_prices=[bar("A", 0), bar("A", 400)]))
    with pytest.raises(ValueError, match="daily_prices"):
        import_tables(store, folder(daily_prices=[bar("B", 0), bar("B", 0, 101.0)]))
    assert collect_rows(store.read(DAILY_PRICES), "symbol") == [("A",), ("A",)]


def test_jdbc_read_is_partitioned_by_date_and_cast_to_schema(spark, monkeypatch):
    calls = []

    def fake_load(_reader, **options):
        calls.append(options)
        return spark.range(1).select(
            F.lit(1).alias("extra"), *(F.lit(None).alias(name) for name in columns)
        )

    columns = DAILY_PRICES.columns | SYMBOLS.columns
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    # The JDBC URL is a placeholder; no connection is opened.
    database = Database(
        spark, "jdbc:postgresql://database.invalid/market", "market", connections=4
    )
    assert dict(database.read(DAILY_PRICES).dtypes) == DAILY_PRICES.columns
    assert dict(database.read(SYMBOLS).dtypes) == SYMBOLS.columns
    prices_options, symbols_options = calls
    assert (
        prices_options["dbtable"],
        prices_options["partitionColumn"],
        prices_options["numPartitions"],
    ) == ("market.daily_prices", "date", "4")
    assert "partitionColumn" not in symbols_options
