"""Queries that validate, parse and load the fundamentals CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapline.features.names import RATING_FEATURES
from gapline.ingest.fundamentals import (
    find_key_violations,
    unpivot_metrics,
    get_latest_dated_fundamentals,
)
from gapline.plans.fundamentals import (
    load_landed_exports,
    quarantine_lines,
    read_landed_file,
)
from gapline.schemas import CSV_LINES, FUNDAMENTALS, KEY_METRICS_TTM, RATIOS_TTM, SCORES
from gapline.sources.store import Store
from gapline.sources.tables import ParquetFolder


def load_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export, replacing the five fundamentals tables atomically, and return the load results."""
    store = Store.scratch(spark).adopt(ParquetFolder(spark, data_dir), FUNDAMENTALS)
    return load_landed_exports(store, _read_csv_lines(spark, data_dir))


def read_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of all financial-score files into typed rows and log the number of rejected lines."""
    scores, _ = read_landed_file(_read_csv_lines(spark, data_dir), SCORES)
    return scores


def read_ttm_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the two wide trailing-twelve-month files into one long table of metric values."""
    metrics = unpivot_metrics(
        _read_csv_lines(spark, data_dir), [KEY_METRICS_TTM, RATIOS_TTM]
    )
    return metrics.select(
        "file_id", "line_no", "metric", "export_date", "file_name", "symbol", "value"
    )


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every line that would abort a load, with the reason and the offending column."""
    return quarantine_lines(Store.scratch(spark), _read_csv_lines(spark, data_dir))


def fundamentals_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate primary keys in each export."""
    return find_key_violations(_read_csv_lines(spark, data_dir))


def latest_fundamental_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each dated valuation and rating across the stored tables and all exports."""
    latest_versions = get_latest_dated_fundamentals(
        ParquetFolder(spark, data_dir), _read_csv_lines(spark, data_dir)
    )
    valuation_cols = ("dcf_version", "dcf", "stock_price")
    rating_cols = ("rating_version", "rating", *RATING_FEATURES)
    return latest_versions.select("symbol", "date", *valuation_cols, *rating_cols)


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read(CSV_LINES)
