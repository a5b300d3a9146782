"""Streaming queries that archive ticks, deduplicate them, or track the latest tick per symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.feed.messages import (
    TICK_ORDER_COLUMNS,
    decode_messages,
    filter_keyed_ticks,
    filter_priced_ticks,
)
from tickloom.functions.clock import utc_date
from tickloom.functions.numbers import finite_or_null
from tickloom.operators.keyed import latest_by
from tickloom.sinks.batch_log import read_batches
from tickloom.sinks.merge import upsert_latest
from tickloom.sources.tables import read_table_if_present
from tickloom.streaming.runner import (
    Batch,
    StreamSettings,
    fan_out,
    run_stream,
    run_to_files,
    run_to_log,
)

# Tick payload fields, excluding delivery metadata.
_CONTENT_SCHEMA = (
    f"symbol STRING, event_time TIMESTAMP, {schemas.MEASURES_SCHEMA}, source STRING"
)
_CONTENT_COLUMNS = tuple(schemas.field_types(_CONTENT_SCHEMA))

_ARCHIVED_TICK_SCHEMA = (
    f"msg_partition INT, msg_offset BIGINT, broker_ts TIMESTAMP, {schemas.TICK_SCHEMA}, "
    "event_time TIMESTAMP, event_date DATE"
)


def start_tick_archive(
    messages: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Archive one tick per message, partitioned by event date, so bars can be recomputed later.

    Each batch is rebalanced by date; otherwise every task would write a file for every date in its
    input. Adaptive query execution splits skewed dates across tasks.
    """
    ticks = decode_messages(messages).withColumn("event_date", utc_date("event_time"))
    return run_to_files(
        ticks.hint("rebalance", "event_date"), target, settings, "event_date"
    )


def read_tick_archive(spark: SparkSession, target: str) -> DataFrame:
    """Read the archived ticks."""
    return read_table_if_present(spark, target, _ARCHIVED_TICK_SCHEMA)


def summarise_archive(archived_ticks: DataFrame) -> DataFrame:
    """Return the tick count, event time range and price range for each date and symbol."""
    price = finite_or_null(F.col("price"))
    return archived_ticks.groupBy("event_date", "symbol").agg(
        F.count("*").alias("ticks"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def start_distinct_ticks(
    messages: DataFrame, target: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that deduplicates resent and redelivered ticks, appending each tick once.

    Ticks stay in state for the watermark delay. Older ticks cannot be checked for duplicates and
    are dropped, so choose a delay that covers both resends and late arrivals.

    ``dropDuplicates`` would shuffle every copy of a tick to one task. An aggregation combines them
    map-side, and the first-seen batch time in its state identifies which ticks are new.
    """
    ticks = settings.with_watermark(filter_keyed_ticks(decode_messages(messages)))
    new_ticks = (
        ticks.withColumn("batch_time", F.current_timestamp())
        .groupBy(*_CONTENT_COLUMNS)
        .agg(F.min("batch_time").alias("first_seen"))
        .filter(F.col("first_seen") == F.current_timestamp())
        .drop("first_seen")
    )
    return run_to_log(settings.true_times(new_ticks, "event_time"), target, settings)


def read_distinct_ticks(spark: SparkSession, target: str) -> DataFrame:
    """Read the deduplicated ticks written by ``start_distinct_ticks``."""
    return read_batches(spark, target, _CONTENT_SCHEMA).drop("batch_id")


def start_latest_ticks(
    messages: DataFrame, target: str, settings: StreamSettings, buckets: int = 8
) -> StreamingQuery:
    """Start a query that upserts the latest tick per symbol. Older ticks never replace newer ones.

    The target table serves as the state. It is hash-partitioned by symbol into a fixed number of
    buckets, and each batch rewrites only the affected buckets.
    """

    def upsert_batch(batch: Batch) -> None:
        upsert_latest(batch.rows, target, ["symbol"], TICK_ORDER_COLUMNS, "bucket")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        fan_out(upsert_batch)(
            latest_by(batch_df, ["symbol"], TICK_ORDER_COLUMNS), batch_id
        )

    ticks = filter_priced_ticks(decode_messages(messages)).drop(
        "broker_ts", "timestamp"
    )
    bucketed_ticks = ticks.withColumn(
        "bucket", F.pmod(F.hash("symbol"), F.lit(buckets))
    )
    return run_stream(bucketed_ticks, write_batch, settings, "append")


def read_latest_ticks(spark: SparkSession, target: str) -> DataFrame:
    """Read the table maintained by ``start_latest_ticks``."""
    return read_table_if_present(spark, target, _CONTENT_SCHEMA).select(
        *_CONTENT_COLUMNS
    )
