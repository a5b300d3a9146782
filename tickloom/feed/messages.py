"""Tick serialization and deserialization. Each message is a UTF-8 JSON object keyed by symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import parse_iso_timestamp
from tickloom.functions.json_text import to_json_text
from tickloom.functions.market import is_valid_price
from tickloom.operators.records import evaluate_once, parse_objects

# Uniquely identifies a message within the topic. Rows with the same ID are redeliveries.
MESSAGE_ID_COLUMNS = ("msg_partition", "msg_offset")
# Sort key for the ticks of a symbol.
TICK_ORDER_COLUMNS = ("event_time", *MESSAGE_ID_COLUMNS)

_QUOTED_MEASURE_PATTERN = r'("(?:price|previous_close|change_pct)":)"(NaN|-?Infinity)"'


def unquote_non_finite_measures(text: Column) -> Column:
    """Strip the quotes that Spark's JSON writer adds around NaN and infinite measures."""
    return F.regexp_replace(text, _QUOTED_MEASURE_PATTERN, "$1$2")


def encode_ticks(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Serialize ticks to binary ``key`` and ``value`` columns, passing ``extra_cols`` through."""
    return ticks.select(
        F.col("symbol").cast("binary").alias("key"),
        to_json_text(*schemas.TICK_COLUMNS).cast("binary").alias("value"),
        *extra_cols,
    )


def decode_payload(payload_col: str = "msg_value") -> Column:
    """Decode a binary column to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(F.col(payload_col).cast("string"))


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Add ``event_time`` from the tick's own timestamp, never from the broker arrival time."""
    return evaluate_once(ticks, "event_time", parse_iso_timestamp(F.col("timestamp")))


def with_tick_fields(messages: DataFrame, payload_col: str = "msg_value") -> DataFrame:
    """Parse the payload and add the tick fields, ``event_time`` and ``is_object``."""
    return with_event_time(
        parse_objects(messages, decode_payload(payload_col), schemas.TICK_SCHEMA)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message to a tick. Unparseable fields become null instead of failing the job."""
    ticks = with_tick_fields(messages)
    return ticks.select(
        *MESSAGE_ID_COLUMNS, "broker_ts", *schemas.TICK_COLUMNS, "event_time"
    )


def filter_keyed_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and event time."""
    return ticks.filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull())


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a valid price and a non-null symbol and event time."""
    return filter_keyed_ticks(ticks).filter(is_valid_price())
