"""UTC date and timestamp helpers.

Calculations use Unix epoch time, so results do not depend on the session time zone
and no calendar object is allocated per row.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# ISO 8601: the common format (seconds, no offset), then all accepted formats in three groups.
_ISO_PLAIN_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"
_ISO_PARTS_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC. Naive values are treated as UTC; None returns the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds, as returned by ``unix_micros``, to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def hours_before(dt: datetime, hours: float) -> datetime:
    """Return the start of a lookback window as a Python datetime, allowing predicate pushdown."""
    return as_utc(dt) - timedelta(hours=hours)


def date_path(root: str, pattern: str, dt: datetime) -> str:
    """Build a path under ``root`` by formatting ``dt`` in UTC with a ``strftime`` pattern."""
    return f"{root.rstrip('/')}/{as_utc(dt).strftime(pattern)}"


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return F.lit(as_utc(dt))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    offset_micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def period_index(timestamp: Column | str, seconds: Column | int) -> Column:
    """Return the index of the timestamp's epoch-aligned period of the given length."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned period of the given length."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def trade_date(timestamp: Column | str) -> Column:
    """Truncate a timestamp to midnight UTC, keeping the timestamp type."""
    return floor_time(timestamp, DAY)


def calendar_periods(day: Column, *period_types: str) -> Column:
    """Return ``(period_type, period_start)`` structs for "day", "week" (from Monday) or "month"."""
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = (
        F.struct(
            F.lit(unit).alias("period_type"), period_starts[unit].alias("period_start")
        )
        for unit in period_types
    )
    return F.array(*periods)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def age_hours(timestamp: Column | str, as_of: datetime) -> Column:
    """Return the fractional hours from ``timestamp`` to ``as_of``."""
    return seconds_between(timestamp, timestamp_literal(as_of)) / HOUR


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'")


def iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO 8601 in UTC with no offset, including six-digit microseconds unless zero."""
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), _ntz_epoch()
    )
    text = F.date_format(timestamp_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.replace(text, F.lit(".000000"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast is too lenient: it parses "2026" as January 1 and "14:31" as a time today.
    """

    def extract_group(group: int, default: str) -> Column:
        matched = F.nullif(F.regexp_extract(text, _ISO_PARTS_PATTERN, group), F.lit(""))
        return F.coalesce(matched, F.lit(default))

    normalized = F.concat(
        F.regexp_extract(text, _ISO_PARTS_PATTERN, 1),
        extract_group(2, ":00"),
        extract_group(3, "Z"),
    )
    micros = F.timestamp_diff(
        "MICROSECOND", _ntz_epoch(), text.try_cast("timestamp_ntz")
    )
    fast_path = F.when(text.rlike(_ISO_PLAIN_PATTERN), F.timestamp_micros(micros))
    return fast_path.when(
        text.rlike(_ISO_PARTS_PATTERN), normalized.try_cast("timestamp")
    )
