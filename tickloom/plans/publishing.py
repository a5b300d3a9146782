"""Jobs that publish tick messages, dead letters and the symbol list."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.feed.messages import (
    MESSAGE_ID_COLUMNS,
    unquote_non_finite_measures,
    encode_ticks,
)
from tickloom.feed.payloads import find_dead_letters, repair_dead_letters
from tickloom.feed.quotes import normalize_quotes, split_quotes
from tickloom.functions.clock import timestamp_literal, iso_timestamp
from tickloom.sinks.files import overwrite_table, write_document
from tickloom.sources.kafka import KafkaTopic, append_to_folder
from tickloom.sources.tables import read_table, read_table_if_present
from tickloom.storage import materialize

logger = logging.getLogger(__name__)


def publish(quotes: DataFrame, target: KafkaTopic | str, quarantine_path: str) -> int:
    """Publish valid quotes as tick messages and return the number sent.

    The target is a Kafka topic or an append-only Parquet directory that emulates one. Rejected
    quotes are appended to ``quarantine_path`` with their rejection reason.
    """
    accepted, rejected = split_quotes(quotes)
    rejected.write.mode("append").parquet(quarantine_path)

    observation = Observation()
    messages = encode_ticks(normalize_quotes(accepted)).observe(
        observation, F.count("*").alias("sent")
    )
    if isinstance(target, KafkaTopic):
        target.send(messages)
    else:
        append_to_folder(messages, target)
    sent_count = observation.get["sent"]
    logger.info("Sent %d messages to %s.", sent_count, target)
    return sent_count


def write_dead_letters(messages: DataFrame, target: str) -> DataFrame:
    """Overwrite the dead-letter table, preserving the original keys and values for replay."""
    dead_letters = find_dead_letters(messages)
    overwrite_table(dead_letters, target)
    return read_table(messages.sparkSession, target, dead_letters.schema)


def reprocess_dead_letters(
    dead_letters: DataFrame,
    retry_path: str,
    parked_path: str,
    topic: KafkaTopic | None = None,
) -> None:
    """Repair and republish recoverable dead letters, and append the rest to ``parked_path`` as is.

    Repaired messages keep their partition and offset and are appended to ``retry_path``, which can
    be read like a topic. Reruns skip messages already in either directory. If a topic is given,
    messages are sent to it first, with at-least-once delivery and their original partition and
    offset in the headers.
    """
    spark = dead_letters.sparkSession
    id_columns = list(MESSAGE_ID_COLUMNS)
    for path in (retry_path, parked_path):
        processed = read_table_if_present(spark, path, schemas.MESSAGE_SCHEMA)
        dead_letters = dead_letters.join(processed, id_columns, "left_anti")
    results = materialize(
        repair_dead_letters(dead_letters.dropDuplicates(id_columns)), "mended-letters"
    )

    encoded = encode_ticks(results.filter("recovered"), *id_columns, "broker_ts")
    value = unquote_non_finite_measures(F.col("value").cast("string")).cast("binary")
    messages = encoded.withColumn("value", value)
    if topic is not None:
        origin_headers = (
            F.struct(F.lit(name), F.col(name).cast("string")) for name in id_columns
        )
        headers = F.array(*origin_headers).cast(
            "ARRAY<STRUCT<key: STRING, value: BINARY>>"
        )
        topic.send(messages.select("key", "value", headers.alias("headers")))
    retry_messages = messages.withColumnsRenamed(
        {"key": "msg_key", "value": "msg_value"}
    )
    retry_messages.write.mode("append").parquet(retry_path)
    unrecoverable = results.filter(~F.col("recovered")).select(
        *schemas.field_types(schemas.DEAD_LETTER_SCHEMA)
    )
    unrecoverable.write.mode("append").parquet(parked_path)


def snapshot_symbols(symbol_list: DataFrame, root: str, as_of: datetime) -> DataFrame:
    """Overwrite ``config/symbols`` with a timestamped snapshot of the symbols in list order.

    The list is maintained manually and does not grow with the data, so it fits in one document.
    """
    listings = F.sort_array(F.collect_list(F.struct("list_position", "symbol")))
    snapshot = symbol_list.agg(
        listings["symbol"].alias("symbols"),
        iso_timestamp(timestamp_literal(as_of)).alias("updated"),
    )
    return write_document(snapshot, f"{root}/config/symbols")
