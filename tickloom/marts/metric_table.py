"""Storage layout, readers and writers for the append-only metric table.

The table is partitioned as ``processed_date=YYYY-MM-DD/delivery=NAME``. Reads of recent rows prune
older dates, and rewriting a delivery overwrites its partition instead of appending duplicates.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import as_utc, timestamp_literal, utc_date
from tickloom.operators.keyed import with_serial_ids
from tickloom.sinks.files import full_overwrite_writer, partition_overwrite_writer
from tickloom.sources.tables import read_table

BAR_KEY = ("event_time", "symbol")
PARTITION_COLUMNS = ("processed_date", "delivery")

# At this allocation rate, 64-bit ids do not overflow until the year 2159.
_ID_EPOCH = datetime(2020, 1, 1, tzinfo=timezone.utc)
_IDS_PER_MILLISECOND = 2**21


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metric table stored in the partitioned layout or as plain Parquet files."""
    return read_table(spark, path, schemas.METRIC_SCHEMA)


def has_partition_columns(metrics: DataFrame) -> bool:
    """Check whether the DataFrame has the metric table's partition columns."""
    return set(PARTITION_COLUMNS) <= set(metrics.columns)


def filter_processed_since(metrics: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows processed at or after ``cutoff``, pruning earlier date partitions."""
    if has_partition_columns(metrics):
        metrics = metrics.filter(
            F.col("processed_date") >= F.lit(as_utc(cutoff).date())
        )
    return metrics.filter(F.col("processed_at") >= timestamp_literal(cutoff))


def add_audit_columns(
    df: DataFrame, processed_at: datetime, first_id: int | None = None
) -> DataFrame:
    """Add ``id`` and ``processed_at`` to new rows. Expects one row per bar.

    By default, ids are derived from ``processed_at``. No delivery is written faster than the id
    allocation rate, so ids increase across deliveries without a counter shared between writers.
    """
    if first_id is None:
        elapsed_millis = (as_utc(processed_at) - _ID_EPOCH) // timedelta(milliseconds=1)
        first_id = elapsed_millis * _IDS_PER_MILLISECOND
    with_ids = with_serial_ids(df, BAR_KEY, first_id)
    return with_ids.withColumn("processed_at", timestamp_literal(processed_at))


def _with_partition_columns(metrics: DataFrame, delivery: str) -> DataFrame:
    """Select the ten metric columns followed by the partition columns."""
    return metrics.select(
        *schemas.METRIC_COLUMNS,
        utc_date("processed_at").alias("processed_date"),
        F.lit(delivery).alias("delivery"),
    )


def append_metrics(metrics: DataFrame, path: str, delivery: str) -> None:
    """Append rows to the table as the named delivery. Rows must have audit columns."""
    writer = partition_overwrite_writer(
        _with_partition_columns(metrics, delivery), path
    )
    writer.partitionBy(*PARTITION_COLUMNS).save(format="parquet")


def replace_metrics(metrics: DataFrame, path: str, delivery: str) -> None:
    """Overwrite the entire table with a single delivery. Rows must have audit columns."""
    full_overwrite_writer(_with_partition_columns(metrics, delivery), path).partitionBy(
        *PARTITION_COLUMNS
    ).save(format="parquet")
