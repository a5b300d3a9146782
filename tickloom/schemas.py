"""Explicit Spark DDL schemas for the tables and JSON documents. Schema inference is never used."""

SYMBOL_LIST_SCHEMA = "list_position BIGINT, symbol STRING, sector STRING"

QUOTE_SCHEMA = (
    "symbol STRING, last_price DOUBLE, previous_close DOUBLE, "
    "three_month_average_volume DOUBLE, market_cap DOUBLE, observed_at TIMESTAMP"
)

# One Kafka record.
MESSAGE_SCHEMA = "msg_offset BIGINT, msg_partition INT, msg_key BINARY, msg_value BINARY, broker_ts TIMESTAMP"

DEAD_LETTER_SCHEMA = f"{MESSAGE_SCHEMA}, reason STRING"

MEASURES_SCHEMA = "price DOUBLE, previous_close DOUBLE, change_pct DOUBLE, volume BIGINT, market_cap BIGINT"

TICK_SCHEMA = f"symbol STRING, {MEASURES_SCHEMA}, timestamp STRING, source STRING"

BAR_MEASURES_SCHEMA = (
    "avg_price DOUBLE, avg_prev_close DOUBLE, avg_change_pct DOUBLE, "
    "total_volume DOUBLE, avg_market_cap DOUBLE"
)
BAR_SCHEMA = (
    f"symbol STRING, {BAR_MEASURES_SCHEMA}, "
    "window_start TIMESTAMP, window_end TIMESTAMP, event_count BIGINT"
)
ARCHIVED_BAR_SCHEMA = f"symbol STRING, {BAR_MEASURES_SCHEMA}, window_start STRING, window_end STRING, event_count BIGINT"

# One revision of a symbol's minute bar.
METRIC_SCHEMA = (
    f"id BIGINT, symbol STRING, {MEASURES_SCHEMA}, "
    "event_time TIMESTAMP, processed_at TIMESTAMP, source STRING"
)

DAILY_SCHEMA = (
    "symbol STRING, trade_date TIMESTAMP, avg_price DOUBLE, high_price DOUBLE, low_price DOUBLE, "
    "avg_change_pct DOUBLE, total_volume BIGINT, event_count BIGINT, last_updated TIMESTAMP"
)

EXPORT_RECORD_SCHEMA = (
    f"symbol STRING, {MEASURES_SCHEMA}, event_time STRING, source STRING"
)

# Object store files, with one row per file or one row per line.
STORED_OBJECT_SCHEMA = "object_key STRING, body STRING, written_at TIMESTAMP"
STORED_LINE_SCHEMA = (
    "object_key STRING, line_no BIGINT, line_text STRING, written_at TIMESTAMP"
)


def field_types(flat_schema: str) -> dict[str, str]:
    """Parse one of the flat schemas above into an ordered mapping of field name to type."""
    return dict(field.split() for field in flat_schema.split(","))


MEASURE_COLUMNS = tuple(field_types(MEASURES_SCHEMA))
TICK_COLUMNS = tuple(field_types(TICK_SCHEMA))
METRIC_COLUMNS = tuple(field_types(METRIC_SCHEMA))
DAILY_COLUMNS = tuple(field_types(DAILY_SCHEMA))
EXPORT_COLUMNS = tuple(field_types(EXPORT_RECORD_SCHEMA))
