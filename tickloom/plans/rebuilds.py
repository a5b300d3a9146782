"""Jobs that recompute or restore stored tables from their sources."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.feed.bars import (
    BAR_DURATION,
    aggregate_bars,
    build_minute_bars,
    to_metric_rows,
)
from tickloom.feed.messages import decode_messages, encode_ticks, with_tick_fields
from tickloom.feed.quotes import normalize_quotes, split_quotes
from tickloom.functions.clock import as_utc, from_epoch_micros, utc_date
from tickloom.marts import recovery
from tickloom.marts.daily import DAILY_MART, daily_summary
from tickloom.marts.metric_table import (
    append_metrics,
    has_partition_columns,
    read_metrics,
    replace_metrics,
    add_audit_columns,
)
from tickloom.marts.staging import stage_metrics
from tickloom.plans.checking import run_suite
from tickloom.sinks.files import overwrite_table, replace_partitions
from tickloom.sources.tables import read_table, read_table_if_present
from tickloom.storage import materialize


def rebuild_history(quotes: DataFrame, root: str, as_of: datetime) -> DataFrame:
    """Run vendor quotes through the full pipeline in one batch and return the daily mart.

    Overwrites ``rejected_quotes``, ``stock_metrics`` and the mart under ``root`` and saves a
    quality report. Ticks are round-tripped through the wire format to match the streaming path.
    """
    spark = quotes.sparkSession
    metrics_path = f"{root}/stock_metrics"
    mart_path = f"{root}/{DAILY_MART}"
    accepted, rejected = split_quotes(quotes)
    overwrite_table(rejected, f"{root}/rejected_quotes")

    ticks = with_tick_fields(encode_ticks(normalize_quotes(accepted)), "value")
    metric_rows = add_audit_columns(
        to_metric_rows(aggregate_bars(ticks)), as_of, first_id=1
    )
    replace_metrics(metric_rows, metrics_path, "rebuild")
    metrics = read_metrics(spark, metrics_path)

    overwrite_table(daily_summary(stage_metrics(metrics)), mart_path)
    daily = read_table(spark, mart_path, schemas.DAILY_SCHEMA)
    run_suite(metrics, daily, root, as_of)
    return daily


def backfill_bars(
    ticks: DataFrame, target: str, duration: str = BAR_DURATION
) -> DataFrame:
    """Recompute bars from all ticks, including late ones, and overwrite their date partitions."""
    bars = build_minute_bars(ticks, duration).withColumn(
        "bar_date", utc_date("window_start")
    )
    replace_partitions(bars, target, "bar_date")
    return read_table_if_present(ticks.sparkSession, target, bars.schema).drop(
        "bar_date"
    )


def repair_bars(messages: DataFrame, metrics_path: str, as_of: datetime) -> DataFrame:
    """Append and return new revisions for bars that are missing or have no valid price.

    The job is idempotent and does not modify existing rows.
    """
    metrics = read_metrics(messages.sparkSession, metrics_path)
    last_id, last_micros = metrics.agg(
        F.max("id"), F.max(F.unix_micros("processed_at"))
    ).first()
    first_id = (last_id or 0) + 1
    processed_at = max(as_utc(as_of), from_epoch_micros((last_micros or 0) + 1))

    repaired_bars = recovery.compute_repair_bars(decode_messages(messages), metrics)
    revisions = materialize(
        add_audit_columns(repaired_bars, processed_at, first_id), "repairs"
    )
    if last_id is None or has_partition_columns(metrics):
        append_metrics(revisions, metrics_path, f"repair-{first_id}")
    else:
        revisions.select(*schemas.METRIC_COLUMNS).write.mode("append").parquet(
            metrics_path
        )
    return revisions


def _write_by_event_date(df: DataFrame, target: str) -> DataFrame:
    with_date = df.withColumn("event_date", utc_date("event_time"))
    overwrite_table(with_date, target, "event_date")
    return read_table(df.sparkSession, target, with_date.schema).drop("event_date")


def restore_from_archive(
    lines: DataFrame, target: str, quarantine_path: str
) -> DataFrame:
    """Rebuild one metric row per bar from the JSON Lines archive and quarantine invalid lines."""
    text_if_invalid = F.when(F.col("window_start").isNull(), F.col("line_text"))
    parsed = recovery.parse_archive(lines).withColumn("line_text", text_if_invalid)
    archived = materialize(parsed, "archive")
    overwrite_table(recovery.get_invalid_lines(archived), quarantine_path)
    return _write_by_event_date(recovery.restore_bars(archived), target)


def load_exports(files: DataFrame, target: str, quarantine_path: str) -> DataFrame:
    """Load JSON array exports into a deduplicated history table and quarantine invalid files."""
    exports = materialize(recovery.parse_exports(files), "exports")
    overwrite_table(
        exports.filter(F.col("records").isNull()).drop("records"), quarantine_path
    )
    return _write_by_event_date(recovery.deduplicate_records(exports), target)
