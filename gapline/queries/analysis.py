"""Event studies and audits of the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapline.analysis import feature_audits, price_audits, studies
from gapline.features import inputs
from gapline.ingest.prices import parse_hourly_bars
from gapline.plans.load import audit_table_keys
from gapline.schemas import (
    API_RESPONSES,
    DAILY_PRICES,
    EARNINGS_CALENDAR,
    PRICE_FEED,
    RAW_TABLES,
    STORED_TABLES,
)
from gapline.sources.tables import ParquetFolder


def gap_by_surprise_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gaps after reports that beat their EPS estimate with gaps after all other reports."""
    return studies.summarize_gaps_by(
        studies.get_surprise_events(ParquetFolder(spark, data_dir)), "eps_pos"
    )


def gap_by_surprise_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gaps by EPS surprise decile."""
    deciles = studies.summarize_gaps_by_decile(
        studies.get_surprise_events(ParquetFolder(spark, data_dir))
    )
    return deciles.select(
        "decile",
        "n_events",
        "min_surprise",
        "max_surprise",
        "mean_gap",
        "median_gap",
        "up_share",
    )


def gap_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gaps after EPS beats and misses by the company's pre-report rating."""
    source = ParquetFolder(spark, data_dir)
    return studies.summarize_gaps_by(
        studies.with_grade(studies.get_surprise_events(source), source),
        "grade",
        "eps_pos",
    )


def event_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price path from five bars before to twenty bars after a report."""
    return studies.compute_average_price_paths(ParquetFolder(spark, data_dir))


def top_gaps_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest upward and downward gaps in each calendar quarter."""
    top_gaps = studies.find_largest_gaps(ParquetFolder(spark, data_dir))
    return top_gaps.select(
        "quarter_start", "side", "gap_rank", "symbol", "name", "date", "raw_gap"
    )


def symbol_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often each company beats its estimates and how strongly its price responds."""
    return studies.build_symbol_profiles(
        studies.get_surprise_events(ParquetFolder(spark, data_dir))
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the two-day gap per year, for report and non-report days."""
    return studies.compute_gap_quantiles(ParquetFolder(spark, data_dir))


def table_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with missing or duplicate primary keys in each non-empty stored or raw table."""
    return audit_table_keys(ParquetFolder(spark, data_dir), STORED_TABLES + RAW_TABLES)


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's invalid bars, which would distort price features and targets."""
    return price_audits.count_invalid_bars(
        inputs.bars(ParquetFolder(spark, data_dir).read(DAILY_PRICES))
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of market trading days missing from each symbol's history, and the reports that fall in them."""
    source = ParquetFolder(spark, data_dir)
    return price_audits.find_missing_bar_ranges(
        source.read(DAILY_PRICES), inputs.reports(source.read(EARNINGS_CALENDAR))
    )


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that the feed would restate, and flag those that affect an earnings target."""
    source = ParquetFolder(spark, data_dir)
    return price_audits.find_restated_bars(source, source.read(PRICE_FEED))


def hourly_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the landed hourly bars by day and reconcile them with the stored daily bars."""
    source = ParquetFolder(spark, data_dir)
    return price_audits.reconcile_hourly(
        parse_hourly_bars(source.read(API_RESPONSES)), source.read(DAILY_PRICES)
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the symbols and bars in the feed, per month and overall."""
    return price_audits.summarize_feed_coverage(
        ParquetFolder(spark, data_dir).read(PRICE_FEED)
    )


def report_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each report reaches the training data and, if not, which step drops it."""
    return feature_audits.audit_report_filters(ParquetFolder(spark, data_dir))


def lookback_feature_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's events that would lose report-history features when limited to a scoring window."""
    return feature_audits.find_truncated_lookbacks(ParquetFolder(spark, data_dir))


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical feature values that depend on data not yet available at the pre-report close."""
    return feature_audits.find_leaked_features(ParquetFolder(spark, data_dir))
