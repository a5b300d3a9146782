"""Payload quality audits: dead-letter detection and repair, and schema drift profiling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.feed.messages import MESSAGE_ID_COLUMNS, decode_payload, with_tick_fields
from tickloom.functions.json_text import (
    JSON_NUMBER_PATTERN,
    json_type,
    tag_strings,
    untag_string,
)
from tickloom.functions.market import is_valid_price
from tickloom.operators.records import parse_documents

_STRING_PRICE_SCHEMA = "STRUCT<price: STRING>"


def find_dead_letters(messages: DataFrame) -> DataFrame:
    """Return invalid messages, deduplicated by ID, with their failure reason and raw bytes."""
    value_bytes = F.octet_length("msg_value").cast("bigint")
    reason = (
        F.when(F.coalesce(value_bytes, F.lit(0)) == 0, "empty")
        .when(~F.col("is_object"), "malformed")
        .when(F.col("event_time").isNull(), "no_event_time")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("price").isNull() | ~is_valid_price(), "bad_price")
        .when(
            ~F.col("msg_key").eqNullSafe(F.col("symbol").cast("binary")), "key_mismatch"
        )
    )
    return (
        with_tick_fields(messages)
        .select(
            *MESSAGE_ID_COLUMNS,
            "broker_ts",
            "msg_key",
            "msg_value",
            reason.alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(list(MESSAGE_ID_COLUMNS))
        .withColumn("value_bytes", value_bytes)
    )


def repair_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Parse and repair tick fields using only the message itself, and add a ``recovered`` flag.

    A missing symbol falls back to the message key, and a quoted price is cast to a number.
    """
    key = F.nullif(decode_payload("msg_key"), F.lit(""))
    raw_price = F.col("as_text.price")
    parsed_price = F.when(
        raw_price.rlike(rf"^{JSON_NUMBER_PATTERN}\z"), raw_price.try_cast("double")
    )
    ticks = parse_documents(
        with_tick_fields(dead_letters),
        "as_text",
        decode_payload(),
        _STRING_PRICE_SCHEMA,
    )
    repaired = ticks.withColumns(
        {
            "symbol": F.coalesce("symbol", key),
            "price": F.coalesce("price", parsed_price),
        }
    )
    is_valid = (
        F.col("symbol").isNotNull() & F.col("event_time").isNotNull() & is_valid_price()
    )
    return repaired.withColumn("recovered", is_valid.eqNullSafe(True)).drop(
        "as_text", "is_object"
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level fields by JSON type: count, first and last seen, and schema conformance.

    Duplicate keys within an object are counted once, using the last value.
    """
    keys = F.map_keys("object")
    keys_if_duplicated = F.when(F.size(F.array_distinct(keys)) < F.size(keys), keys)
    subsequent_keys = F.slice("repeats", F.col("pos") + 2, F.size("repeats"))
    fields = (
        parse_documents(
            messages, "object", tag_strings(decode_payload()), "MAP<STRING, STRING>"
        )
        .withColumn("repeats", keys_if_duplicated)
        .select("broker_ts", "repeats", F.posexplode("object"))
        .filter(
            F.col("repeats").isNull() | ~F.array_contains(subsequent_keys, F.col("key"))
        )
    )
    counts = fields.groupBy("key", json_type("value").alias("json_type")).agg(
        F.count("*").alias("messages"),
        F.min("broker_ts").alias("first_seen"),
        F.max("broker_ts").alias("last_seen"),
    )
    expected_fields = [
        f"{'string' if data_type == 'STRING' else 'number'} {name}"
        for name, data_type in schemas.field_types(schemas.TICK_SCHEMA).items()
    ]
    return counts.select(
        untag_string("key").alias("field_name"),
        *counts.columns[1:],
        F.concat_ws(" ", "json_type", untag_string("key"))
        .isin(expected_fields)
        .alias("expected"),
    )
