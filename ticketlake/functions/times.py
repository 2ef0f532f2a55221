"""Timestamp parsing, formatting and arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC. ``date_format``, ``date_trunc`` and
``timestamp_diff`` convert them through the session time zone, which shifts values that fall in a
daylight-saving gap. The expressions here are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MICROS_PER_MINUTE
DAY = 24 * HOUR

EPOCH = "1970-01-01T00:00:00"
# JSON options that preserve microsecond precision in timestamps.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_ISO_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_ISO_LENGTH = len("YYYY-MM-DDTHH:MM:SS.ffffff")


def time_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a string."""
    return F.lit(text).cast("timestamp_ntz")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff``, omitting a zero fraction."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, _ISO_LENGTH, "0")).otherwise(text)


def parse_iso(text: Column) -> Column:
    """Strictly parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]``, returning null for invalid timestamps."""
    return F.when(text.rlike(_ISO_PATTERN), text.try_cast("timestamp_ntz"))


def time_of_day(text: Column) -> Column:
    """Extract ``HH:MM:SS`` from an ISO string. Strings without a ``T`` are returned unchanged."""
    time_part = F.split_part(text, F.lit("T"), F.lit(2))
    return F.when(text.contains("T"), F.substring_index(time_part, ".", 1)).otherwise(
        text
    )


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return ((end - start).cast("decimal(18, 6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return add_micros(time_literal(EPOCH), micros)


def add_micros(timestamp: Column, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return F.timestamp_add("MICROSECOND", F.lit(micros), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def as_utc(instant: Column) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def utc_now() -> Column:
    """Return the current UTC timestamp, evaluated once per query or micro-batch."""
    return as_utc(F.current_timestamp())
