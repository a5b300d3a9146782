"""Session windows of continuous feed activity for each symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import storage
from tickloom.feed.messages import decode_messages, filter_keyed_ticks
from tickloom.session import temporary_setting
from tickloom.sources.tables import read_table_if_present
from tickloom.streaming.runner import StreamSettings, run_to_files

_SESSION_SCHEMA = (
    "symbol STRING, session_start TIMESTAMP, session_end TIMESTAMP, ticks BIGINT"
)

# Merge sessions before the shuffle to avoid skew from sending all of a hot symbol's ticks to one task.
_MERGE_BEFORE_SHUFFLE_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def start_feed_sessions(
    messages: DataFrame,
    target: str,
    settings: StreamSettings,
    max_silence: str = "120 seconds",
) -> StreamingQuery:
    """Start a query that appends each session once the watermark has closed it.

    Open sessions can still be extended or merged.
    """
    ticks = filter_keyed_ticks(decode_messages(messages)).withColumn(
        "clock", F.col("event_time")
    )
    sessions = (
        settings.with_watermark(ticks, "clock")
        .groupBy("symbol", F.session_window("clock", max_silence))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("ticks"),
        )
        .drop("session_window")
    )
    # A query copies the Spark session config on start, so the override can be reverted afterwards.
    with temporary_setting(messages.sparkSession, _MERGE_BEFORE_SHUFFLE_KEY, True):
        return run_to_files(sessions, target, settings)


def read_feed_sessions(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Read a stopped query's closed sessions, plus those still open in its state store."""
    closed_sessions = read_table_if_present(spark, target, _SESSION_SCHEMA)
    if not storage.count_matches(spark, f"{checkpoint}/commits/*"):
        return closed_sessions
    state_df = spark.read.format("statestore").load(checkpoint)
    return closed_sessions.union(
        state_df.select("key.symbol", "value.min", "value.max", "value.count")
    )
