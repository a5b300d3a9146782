"""Utilities for running streaming queries: checkpoints, triggers, watermarks and batch sinks."""

import logging
import math
import threading
from collections.abc import Callable
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom import storage
from tickloom.functions.clock import WEEK, add_seconds
from tickloom.session import temporary_setting
from tickloom.sinks.batch_log import append_batch, batch_folder_glob

logger = logging.getLogger(__name__)

WATERMARK = "30 seconds"
TRIGGER_INTERVAL = "10 seconds"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_INPUT_BYTES_PER_PARTITION = 2**30
_BATCH_BYTES_PER_CORE = 2**30
# A task holds its partition of a batch in hash tables, at 20 to 30 times the on-disk size.
_BATCH_BYTES_PER_PARTITION = 2**24
_MIN_ROWS_PER_FILE = 10_000

# Keep state on executor disks rather than on the JVM heap, unless the session overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark's initial watermark is the Unix epoch, so ticks before 1970 would be dropped as late.
# Watermarked timestamps are therefore shifted forward by 1,973 years. The shift is a multiple of
# a week and of all common window durations, which keeps windows aligned.
_EVENT_TIME_SHIFT = 720 * 11 * 13 * WEEK

# A query copies the session config on start, so queries sharing a session must start one at a time.
_query_start_lock = threading.Lock()

BatchSink = Callable[[DataFrame, int], None]


def backlog_batch_bytes(spark: SparkSession) -> int:
    """Return the target input bytes per micro-batch, for use when no watermark makes order matter."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class StreamSettings:
    """Streaming query settings, with defaults suited to live input.

    Without a ``trigger``, the query processes the available data and stops. Without a
    ``watermark``, no rows are dropped as late, but state is never evicted. A checkpoint fixes the
    number of state ``partitions`` on its first run, defaulting to the session's shuffle partition
    count. ``scan_tasks`` only applies inside ``bounded_scans``.
    """

    checkpoint: str
    watermark: str | None = WATERMARK
    trigger: str | None = TRIGGER_INTERVAL
    partitions: int | None = None
    scan_tasks: int = 1

    @classmethod
    def for_backlog(
        cls,
        spark: SparkSession,
        source: str,
        checkpoint: str,
        watermark: str | None = None,
        bytes_per_batch: int | None = None,
    ) -> "StreamSettings":
        """Create settings for a bounded, unordered backlog of stored input.

        Spark cannot coalesce or split state partitions at runtime, and each one writes files in
        every batch. Use one per core, adding more only as needed to limit the state size and batch
        input per partition. Without ``bytes_per_batch``, the source is treated as a single batch.
        """
        source_bytes = storage.size_in_bytes(spark, source)
        batch_partitions = math.ceil(
            min(source_bytes, bytes_per_batch or source_bytes)
            / _BATCH_BYTES_PER_PARTITION
        )
        state_partitions = source_bytes // _INPUT_BYTES_PER_PARTITION
        partitions = max(
            batch_partitions, state_partitions, spark.sparkContext.defaultParallelism
        )
        return cls(
            checkpoint,
            watermark,
            trigger=None,
            partitions=partitions,
            scan_tasks=batch_partitions,
        )

    def bounded_scans(self, spark: SparkSession) -> AbstractContextManager[None]:
        """Scan each batch with about ``scan_tasks`` tasks, unless the session already uses more.

        Each scan task partially aggregates its rows in a hash table, so its input needs the same
        size limit as a state partition's. A single Parquet row group cannot be split.

        File sources use the current session config rather than the query's copy, so both start
        and await the query inside the ``with`` block.
        """
        min_partitions = (
            spark.conf.get(_MIN_SCAN_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        if self.scan_tasks <= int(min_partitions):
            return nullcontext()
        return temporary_setting(spark, _MIN_SCAN_PARTITIONS_KEY, self.scan_tasks)

    def with_watermark(self, df: DataFrame, time_col: str = "event_time") -> DataFrame:
        """Shift ``time_col`` forward and watermark it, if a watermark is configured.

        Use ``true_times`` to undo the shift.
        """
        if self.watermark is None:
            return df
        return df.withColumn(
            time_col, add_seconds(time_col, _EVENT_TIME_SHIFT)
        ).withWatermark(time_col, self.watermark)

    def true_times(self, df: DataFrame, *time_cols: str) -> DataFrame:
        """Undo the ``with_watermark`` shift on ``time_cols``, which default to the window bounds."""
        if self.watermark is None:
            return df
        columns = time_cols or ("window_start", "window_end")
        return df.withColumns(
            {name: add_seconds(name, -_EVENT_TIME_SHIFT) for name in columns}
        )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with the configured checkpoint and trigger."""
        trigger_options = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(
            **trigger_options
        )
        with _query_start_lock, ExitStack() as stack:
            query_conf = {
                key: spark.conf.get(key, default)
                for key, default in _STATE_STORE_CONF.items()
            }
            if self.partitions is not None:
                query_conf[_SHUFFLE_PARTITIONS_KEY] = self.partitions
            for key, value in query_conf.items():
                stack.enter_context(temporary_setting(spark, key, value))
            return writer.start()

    def refuse_foreign_output(self, spark: SparkSession, batch_glob: str) -> None:
        """Raise ``ValueError`` if the checkpoint is new but the target already contains batches.

        Batch IDs restart with a new checkpoint and would collide with the existing ones.
        """
        is_new_checkpoint = not storage.count_matches(
            spark, f"{self.checkpoint}/offsets/*"
        )
        if is_new_checkpoint and storage.count_matches(spark, batch_glob):
            raise ValueError(
                f"{batch_glob} was written from another checkpoint; use a new target."
            )


@dataclass(frozen=True)
class Batch:
    """A materialised, non-empty micro-batch."""

    rows: DataFrame
    id: int
    size: int

    def in_few_files(self, df: DataFrame) -> DataFrame:
        """Coalesce a DataFrame derived from this batch to avoid writing many small files."""
        return df.coalesce(math.ceil(self.size / _MIN_ROWS_PER_FILE))


def fan_out(*sinks: Callable[[Batch], None]) -> BatchSink:
    """Return a sink that caches each batch and, if it is non-empty, passes it to ``sinks`` in order.

    An error in any sink fails the batch, which Spark then replays on restart.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(batch_df):
            batch = Batch(batch_df, batch_id, batch_df.count())
            if batch.size:
                for sink in sinks:
                    sink(batch)
                logger.info("Batch %d: wrote %d rows.", batch.id, batch.size)

    return write_batch


def run_stream(
    df: DataFrame,
    sink: BatchSink,
    settings: StreamSettings,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that sends each micro-batch to ``sink``."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(sink)
    return settings.start(df.sparkSession, writer)


def run_to_log(df: DataFrame, target: str, settings: StreamSettings) -> StreamingQuery:
    """Start a query that appends each micro-batch's new and updated rows to a batch log."""
    settings.refuse_foreign_output(df.sparkSession, batch_folder_glob(target))

    def append_as_is(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, target, batch_id)

    def append_coalesced(batch: Batch) -> None:
        append_batch(batch.in_few_files(batch.rows), target, batch.id)

    # Counting and coalescing pays off for a live stream's many small batches, but not for a
    # backlog's few large ones.
    sink = fan_out(append_coalesced) if settings.trigger else append_as_is
    return run_stream(df, sink, settings)


def run_to_files(
    df: DataFrame, target: str, settings: StreamSettings, *partition_by: str
) -> StreamingQuery:
    """Start a query that appends finalised rows to a Parquet table with exactly-once semantics."""
    settings.refuse_foreign_output(df.sparkSession, f"{target}/_spark_metadata/*")
    writer = df.writeStream.format("parquet").option("path", target)
    return settings.start(df.sparkSession, writer.partitionBy(*partition_by))


def count_dropped_late_rows(query: StreamingQuery) -> dict[int, int]:
    """Return watermark-dropped row counts by batch ID, for recent batches that dropped any.

    Spark counts rows after partial aggregation, so each dropped row represents at least one tick.
    """
    counts = (
        (
            progress.batchId,
            sum(op.numRowsDroppedByWatermark for op in progress.stateOperators),
        )
        for progress in query.recentProgress
    )
    return {batch_id: num_dropped for batch_id, num_dropped in counts if num_dropped}


def await_stream(query: StreamingQuery, poll_seconds: int = 10) -> int:
    """Wait for a query to terminate, logging late data as it occurs. Return the dropped row count.

    If the query fails, its exception is propagated.
    """
    logged_counts: dict[int, int] = {}
    terminated = False
    try:
        while not terminated:
            terminated = query.awaitTermination(poll_seconds)
            for batch_id, num_dropped in sorted(
                count_dropped_late_rows(query).items() - logged_counts.items()
            ):
                logger.warning(
                    "Batch %d dropped %d or more rows as too late.",
                    batch_id,
                    num_dropped,
                )
                logged_counts[batch_id] = num_dropped
    finally:
        query.stop()
    return sum(logged_counts.values())
