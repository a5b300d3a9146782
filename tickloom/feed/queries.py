"""Built-in queries over the feed tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feed import bars, payloads, prints, traffic
from tickloom.feed.messages import decode_messages
from tickloom.feed.quotes import split_quotes
from tickloom.sources.tables import load


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every broker message to a typed tick with its event time."""
    return decode_messages(load(spark, data_dir, "tick_messages"))


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor quotes that fail validation, with their rejection reason."""
    _, rejected = split_quotes(load(spark, data_dir, "vendor_quotes"))
    return rejected


def bar_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every minute bar revision for a 10-second trigger interval."""
    return bars.build_revision_log(decode_ticks(spark, data_dir))


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages per minute, with the running total and cumulative average rate."""
    return traffic.compute_rate_by_minute(load(spark, data_dir, "tick_messages"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that the consumer never received."""
    return traffic.find_missing_offsets(load(spark, data_dir, "tick_messages"))


def hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least five percent of a broker partition's keyed messages."""
    return traffic.find_hot_keys(load(spark, data_dir, "tick_messages"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency percentiles from tick to broker and from bar start to storage."""
    metrics = load(spark, data_dir, "stock_metrics")
    return traffic.compute_daily_latencies(decode_ticks(spark, data_dir), metrics)


def late_tick_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks that each candidate watermark delay would drop per day."""
    return traffic.compute_watermark_drops(decode_ticks(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed payload fields and JSON types against the tick schema."""
    return payloads.profile_payload_fields(load(spark, data_dir, "tick_messages"))


def fallback_tick_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of simulated fallback ticks per symbol and day."""
    return prints.compute_fallback_impact(decode_ticks(spark, data_dir))


def frozen_quote_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale quote runs in which a symbol's price was unchanged for at least two minutes."""
    return prints.find_stale_quote_runs(load(spark, data_dir, "vendor_quotes"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks whose price is an outlier relative to the rolling median."""
    return prints.detect_price_spikes(decode_ticks(spark, data_dir))
