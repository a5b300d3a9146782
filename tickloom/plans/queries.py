"""Entry points that run the batch jobs against a data directory.

Each writes to a new directory in the shared scratch space and returns the stored output.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.feed.messages import MESSAGE_ID_COLUMNS, decode_payload
from tickloom.feed.queries import decode_ticks
from tickloom.operators.records import parse_objects
from tickloom.plans import publishing, rebuilds, refresh
from tickloom.quality.coverage import roll_up_sketches
from tickloom.sources.tables import load, read_existing_columns, read_table, table_path
from tickloom.storage import materialize, create_scratch_dir


def publish_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish vendor quotes to a directory that emulates the topic, and read them back."""
    root = create_scratch_dir(spark, "publish")
    quotes = load(spark, data_dir, "vendor_quotes")
    publishing.publish(quotes, f"{root}/topic", f"{root}/rejected")
    messages = read_table(spark, f"{root}/topic", schemas.MESSAGE_SCHEMA)
    ticks = parse_objects(messages, decode_payload(), schemas.TICK_SCHEMA)
    return ticks.select(F.col("msg_key").cast("string"), *schemas.TICK_COLUMNS)


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to the dead-letter table and list them with their failure reasons."""
    target = f"{create_scratch_dir(spark, 'dead-letters')}/messages"
    messages = load(spark, data_dir, "tick_messages")
    dead_letters = publishing.write_dead_letters(messages, target)
    return dead_letters.select(
        *MESSAGE_ID_COLUMNS, "broker_ts", "reason", "value_bytes"
    )


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and replay the dead letters, returning each outcome with any republished message."""
    root = create_scratch_dir(spark, "replay")
    id_columns = list(MESSAGE_ID_COLUMNS)
    messages = load(spark, data_dir, "tick_messages")
    dead_letters = publishing.write_dead_letters(messages, f"{root}/dead_letters")
    publishing.reprocess_dead_letters(dead_letters, f"{root}/retry", f"{root}/parked")
    retried = read_table(spark, f"{root}/retry", schemas.MESSAGE_SCHEMA)
    ticks = parse_objects(retried, decode_payload(), schemas.TICK_SCHEMA)
    outcome = (
        F.when(F.col("is_object"), "republished").otherwise("parked").alias("outcome")
    )
    return (
        dead_letters.select(*id_columns, "reason")
        .join(ticks, id_columns, "left")
        .select(
            *id_columns,
            "reason",
            outcome,
            F.col("msg_key").cast("string"),
            *schemas.TICK_COLUMNS,
        )
    )


def backfill_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all minute bars from the stored messages and write them partitioned by date."""
    ticks = decode_ticks(spark, data_dir)
    return rebuilds.backfill_bars(
        ticks, f"{create_scratch_dir(spark, 'backfill')}/bars"
    )


def restore_from_bar_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metric table, one row per bar, from the JSON Lines archive."""
    root = create_scratch_dir(spark, "restore")
    lines = load(spark, data_dir, "bar_archive")
    return rebuilds.restore_from_archive(
        lines, f"{root}/bars", f"{root}/unusable_lines"
    )


def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nightly exports from all sites into one typed, deduplicated history table."""
    root = create_scratch_dir(spark, "export-history")
    files = load(spark, data_dir, "export_files")
    return rebuilds.load_exports(files, f"{root}/history", f"{root}/unusable_files")
