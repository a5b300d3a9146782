"""Preconfigured streaming queries that run against a data directory.

Each query processes its source table as a backlog, writes to a new directory in the shared scratch
space, and returns the output.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.plans.refresh import refresh_models
from tickloom.sources.tables import (
    load,
    load_stream,
    read_table_if_present,
    stream_table,
    table_path,
)
from tickloom.storage import create_scratch_dir
from tickloom.streaming import (
    alerts,
    breadth,
    ingest,
    live_daily,
    monitors,
    producer,
    sessions,
    ticks,
)
from tickloom.streaming.runner import (
    WATERMARK,
    StreamSettings,
    await_stream,
    backlog_batch_bytes,
)


@contextmanager
def _backlog_run(
    spark: SparkSession, source: str, **options
) -> Iterator[tuple[str, StreamSettings]]:
    """Yield an output path and settings for streaming a file or directory as a backlog."""
    root = create_scratch_dir(spark, "stream")
    settings = StreamSettings.for_backlog(
        spark, source, f"{root}/checkpoint", **options
    )
    with settings.bounded_scans(spark):
        yield f"{root}/output", settings


def _micro_batch_run(
    spark: SparkSession, data_dir: str, table: str = "tick_messages"
) -> AbstractContextManager[tuple[str, StreamSettings]]:
    """Return the run context for reading a table with ``_stream_in_micro_batches``."""
    return _backlog_run(
        spark, table_path(data_dir, table), bytes_per_batch=backlog_batch_bytes(spark)
    )


def _single_batch_run(
    spark: SparkSession, data_dir: str, watermark: str | None = None
) -> AbstractContextManager[tuple[str, StreamSettings]]:
    """Return the run context for reading all messages with ``_stream_in_single_batch``."""
    return _backlog_run(
        spark, table_path(data_dir, "tick_messages"), watermark=watermark
    )


def _stream_in_micro_batches(
    spark: SparkSession, data_dir: str, table: str = "tick_messages"
) -> DataFrame:
    """Stream a table in size-limited micro-batches, for queries that accept rows in any order."""
    return load_stream(spark, data_dir, table, backlog_batch_bytes(spark))


def _stream_in_single_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages in one micro-batch.

    Use this for queries that would treat ticks in subsequent batches as late data.
    """
    return load_stream(spark, data_dir, "tick_messages")


def ingest_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer and return each bar's latest metric row with its archived tick count."""
    with _micro_batch_run(spark, data_dir) as (root, settings):
        archive = ingest.BarArchive(root)
        metric_sink = ingest.MetricSink(f"{root}/stock_metrics")
        await_stream(
            ingest.start_ingest(
                _stream_in_micro_batches(spark, data_dir),
                archive,
                metric_sink,
                settings,
            )
        )
    return ingest.read_ingested(spark, archive, metric_sink)


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute bars finalised by the watermark, each exactly once."""
    with _single_batch_run(spark, data_dir, WATERMARK) as (target, settings):
        await_stream(
            ingest.start_closed_bars(
                _stream_in_single_batch(spark, data_dir), target, settings
            )
        )
    return read_table_if_present(spark, target, schemas.BAR_SCHEMA)


def archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all ticks, partitioned by date, and return a summary of the archive."""
    with _micro_batch_run(spark, data_dir) as (target, settings):
        await_stream(
            ticks.start_tick_archive(
                _stream_in_micro_batches(spark, data_dir), target, settings
            )
        )
    return ticks.summarise_archive(ticks.read_tick_archive(spark, target))


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ticks, with resends and redeliveries removed."""
    with _micro_batch_run(spark, data_dir) as (target, settings):
        await_stream(
            ticks.start_distinct_ticks(
                _stream_in_micro_batches(spark, data_dir), target, settings
            )
        )
    return ticks.read_distinct_ticks(spark, target)


def stream_latest_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each symbol."""
    with _micro_batch_run(spark, data_dir) as (target, settings):
        await_stream(
            ticks.start_latest_ticks(
                _stream_in_micro_batches(spark, data_dir), target, settings
            )
        )
    return ticks.read_latest_ticks(spark, target)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily summaries computed incrementally from the latest revision of each bar."""
    with _micro_batch_run(spark, data_dir, "stock_metrics") as (root, settings):
        metrics = _stream_in_micro_batches(spark, data_dir, "stock_metrics")
        await_stream(live_daily.start_live_daily(metrics, root, settings))
    return live_daily.read_live_daily(spark, root)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each 2% price move in a symbol that stabilised after its last alert."""
    with _single_batch_run(spark, data_dir) as (target, settings):
        await_stream(
            alerts.start_price_alerts(
                _stream_in_single_batch(spark, data_dir), target, settings
            )
        )
    return alerts.read_price_alerts(spark, target)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's feed sessions, split on gaps of more than two minutes."""
    with _single_batch_run(spark, data_dir, WATERMARK) as (target, settings):
        await_stream(
            sessions.start_feed_sessions(
                _stream_in_single_batch(spark, data_dir), target, settings
            )
        )
    return sessions.read_feed_sessions(spark, target, settings.checkpoint)


def _run_monitor(
    monitor: monitors.Monitor,
    spark: SparkSession,
    data_dir: str,
    **other_inputs: DataFrame,
) -> DataFrame:
    with _micro_batch_run(spark, data_dir) as (target, settings):
        await_stream(
            monitor.start(
                _stream_in_micro_batches(spark, data_dir),
                target,
                settings,
                **other_inputs,
            )
        )
    return monitor.read(spark, target)


def stream_sliding_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per symbol over five-minute windows that slide every minute."""
    return _run_monitor(monitors.SLIDING_PRICES, spark, data_dir)


def stream_sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of active symbols and of up, down and flat ticks per sector and minute."""
    with _micro_batch_run(spark, data_dir) as (target, settings):
        messages = _stream_in_micro_batches(spark, data_dir)
        symbol_list = load(spark, data_dir, "symbol_list")
        await_stream(
            breadth.start_sector_breadth(messages, target, settings, symbol_list)
        )
    return breadth.read_sector_breadth(spark, target)


def stream_feed_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare polled quotes with published ticks for each symbol and minute."""
    quotes = _stream_in_micro_batches(spark, data_dir, "vendor_quotes")
    return _run_monitor(monitors.FEED_CROSSCHECK, spark, data_dir, quotes=quotes)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on messages in five-minute windows of arrival time."""
    return _run_monitor(monitors.MESSAGE_QUALITY, spark, data_dir)
