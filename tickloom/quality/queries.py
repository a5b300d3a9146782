"""Entry points that run data quality audits against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.marts.recovery import parse_archive
from tickloom.quality import coverage, duplicates, history, profile
from tickloom.sources.tables import load


def missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each symbol's minute series, distinguishing them from feed-wide outages."""
    return coverage.find_minute_gaps(load(spark, data_dir, "stock_metrics"))


def reconcile_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the archive with the metric table, counting the bars missing from either."""
    archived = parse_archive(load(spark, data_dir, "bar_archive"))
    return coverage.compare_sinks(archived, load(spark, data_dir, "stock_metrics"))


def metrics_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily profile of each numeric column in the metric table."""
    return profile.build_daily_profile(load(spark, data_dir, "stock_metrics"))


def quality_report_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per day and check across the saved reports of all sites."""
    return history.compute_failure_trends(load(spark, data_dir, "quality_reports"))


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive gate failures into incidents, with their time to recovery."""
    return history.find_incidents(load(spark, data_dir, "quality_reports"))


def skipped_gate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a site's quality gate produced no valid report."""
    return history.find_skipped_runs(load(spark, data_dir, "quality_reports"))


def replayed_metric_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate batches written to the metric table under new IDs."""
    return duplicates.find_replayed_batches(load(spark, data_dir, "stock_metrics"))


def symbol_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted symbols in the metric table and match them to their listed spellings."""
    metrics = load(spark, data_dir, "stock_metrics")
    return duplicates.find_unlisted_symbols(
        metrics, load(spark, data_dir, "symbol_list")
    )
