"""Aggregate tick messages into minute bars and write them to the archive and the metric table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas, storage
from tickloom.feed.bars import (
    BAR_DURATION,
    VolumeAggregate,
    aggregate_bars,
    to_bar_schema,
    to_metric_rows,
)
from tickloom.feed.messages import decode_messages
from tickloom.functions.clock import date_path, from_epoch_micros, iso_timestamp
from tickloom.marts.metric_table import BAR_KEY, append_metrics, add_audit_columns
from tickloom.marts.revisions import REVISION_ORDER
from tickloom.plans.exports import load_database
from tickloom.sinks.batch_log import read_latest_records
from tickloom.sinks.files import write_records
from tickloom.sources.database import Database
from tickloom.sources.tables import empty_table, read_table_if_present
from tickloom.streaming.runner import (
    Batch,
    StreamSettings,
    fan_out,
    run_stream,
    run_to_files,
    run_to_log,
)

_ARCHIVE_PATH_PATTERN = (
    r"^.*/raw/(\d{4})/(\d\d)/(\d\d)/epoch_(\d+)_(\d\d)(\d\d)(\d\d).*$"
)


def _get_processed_at(batch: Batch) -> datetime:
    return from_epoch_micros(
        batch.rows.select(F.unix_micros("processed_at")).first()[0]
    )


@dataclass(frozen=True)
class BarArchive:
    """A sink that archives each batch's bars under ``root/raw``, preserving zeros and nulls."""

    root: str
    file_format: str = "json"

    def __call__(self, batch: Batch) -> None:
        pattern = f"raw/%Y/%m/%d/epoch_{batch.id}_%H%M%S"
        folder = date_path(self.root, pattern, _get_processed_at(batch))
        bars_df = batch.in_few_files(to_bar_schema(batch.rows))
        if self.file_format == "json":
            window_bounds = {
                name: iso_timestamp(name) for name in ("window_start", "window_end")
            }
            bars_df = bars_df.withColumns(window_bounds)
        write_records(bars_df, folder, self.file_format)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all archived revisions, parsing ``written_at`` and ``batch_id`` from their paths."""
        if not storage.exists(spark, f"{self.root}/raw"):
            return empty_table(
                spark, f"{schemas.BAR_SCHEMA}, written_at TIMESTAMP, batch_id BIGINT"
            )
        reader = spark.read.options(recursiveFileLookup=True, timeZone="UTC")
        bars_df = reader.load(f"{self.root}/raw", self.file_format, schemas.BAR_SCHEMA)
        written_at = F.regexp_replace(
            "_metadata.file_path", _ARCHIVE_PATH_PATTERN, "$1-$2-$3T$5:$6:$7Z"
        )
        batch_id = F.regexp_extract("_metadata.file_path", _ARCHIVE_PATH_PATTERN, 4)
        return bars_df.withColumns(
            {
                "written_at": written_at.try_cast("timestamp"),
                "batch_id": batch_id.try_cast("bigint"),
            }
        )


@dataclass(frozen=True)
class MetricSink:
    """A sink that appends each batch's bars to the metric table, and to a database if given."""

    path: str
    zero_as_null: bool = True
    database: Database | None = None

    def __call__(self, batch: Batch) -> None:
        df = to_metric_rows(batch.rows, zero_as_null=self.zero_as_null)
        processed_at = _get_processed_at(batch)
        metrics_df = add_audit_columns(df, processed_at)
        delivery_id = f"batch-{batch.id}-{processed_at:%H%M%S%f}"
        append_metrics(batch.in_few_files(metrics_df), self.path, delivery_id)
        if self.database is not None:
            load_database(metrics_df, self.database)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all revisions in the metric table."""
        return read_table_if_present(spark, self.path, schemas.METRIC_SCHEMA)


def _build_bars(
    messages: DataFrame,
    settings: StreamSettings,
    duration: str,
    volume_agg: VolumeAggregate = "avg",
) -> DataFrame:
    ticks_df = settings.with_watermark(decode_messages(messages))
    return settings.true_times(aggregate_bars(ticks_df, duration, volume_agg))


def start_ingest(
    messages: DataFrame,
    archive: BarArchive,
    metric_sink: MetricSink,
    settings: StreamSettings,
    duration: str = BAR_DURATION,
    volume_agg: VolumeAggregate = "avg",
) -> StreamingQuery:
    """Start a stream that writes every bar revision to the archive and then to the metric table.

    Both sinks identify a batch by its ID and timestamp, so replays are idempotent and a consumer
    with a new checkpoint can keep writing to the same outputs.
    """
    bars_df = _build_bars(messages, settings, duration, volume_agg)
    # In a stream, current_timestamp() is the checkpointed batch time, so it is stable on replay.
    timestamped_df = bars_df.withColumn("processed_at", F.current_timestamp())
    return run_stream(timestamped_df, fan_out(archive, metric_sink), settings)


def read_ingested(
    spark: SparkSession, archive: BarArchive, metric_sink: MetricSink
) -> DataFrame:
    """Read each bar's latest metric row, with the ``event_count`` of its latest archived record."""
    value_cols = (*schemas.MEASURE_COLUMNS, "source")
    metrics_df = metric_sink.read(spark).select(
        *BAR_KEY, F.struct(*REVISION_ORDER, *value_cols).alias("row")
    )
    archived_df = archive.read(spark).select(
        F.col("window_start").alias("event_time"),
        "symbol",
        F.struct("written_at", "batch_id", "event_count").alias("line"),
    )
    return (
        metrics_df.unionByName(archived_df, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(F.max("row").alias("row"), F.max("line").alias("line"))
        .select(
            "symbol",
            "event_time",
            *(f"row.{name}" for name in value_cols),
            "line.event_count",
        )
    )


def start_bar_revisions(
    messages: DataFrame,
    target: str,
    settings: StreamSettings,
    duration: str = BAR_DURATION,
) -> StreamingQuery:
    """Start a stream that writes every bar revision, unchanged, to a batch log."""
    return run_to_log(
        to_bar_schema(_build_bars(messages, settings, duration)), target, settings
    )


def read_current_bars(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest revision of each bar written by ``start_bar_revisions``."""
    return read_latest_records(
        spark, target, schemas.BAR_SCHEMA, ["window_start", "symbol"]
    )


def start_closed_bars(
    messages: DataFrame,
    target: str,
    settings: StreamSettings,
    duration: str = BAR_DURATION,
) -> StreamingQuery:
    """Append each bar once, when the watermark closes it. Open bars stay in checkpointed state."""
    return run_to_files(
        to_bar_schema(_build_bars(messages, settings, duration)), target, settings
    )
