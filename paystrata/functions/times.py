"""Time arithmetic on ``timestamp_ntz`` values interpreted as UTC.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert such values through the session time zone
and shift those that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

# India Standard Time, used for operator notifications and daily reports.
LOCAL_OFFSET = timedelta(hours=5, minutes=30)

LOG_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?Z?\z"

# Without this reader and writer option, CSV and JSON truncate timestamps to milliseconds.
FULL_PRECISION_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

EPOCH = datetime(1970, 1, 1)
MICROSECONDS_PER_UNIT = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
}


def timestamp_literal(dt: datetime) -> Column:
    """Convert a ``datetime`` to a UTC ``timestamp_ntz`` literal. Naive values are assumed to be UTC."""
    naive_utc = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return lit(naive_utc.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to UTC wall-clock time."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), timestamp_literal(EPOCH)
    )


def utc_now() -> Column:
    """Return the current UTC timestamp, evaluated once per query or micro-batch."""
    return as_utc(current_timestamp())


def to_local_time(timestamp: Column) -> Column:
    return timestamp + lit(LOCAL_OFFSET)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_log_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional ``T``, fractional seconds and ``Z``; return null if invalid."""
    return when(
        text.rlike(LOG_TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        text.try_cast("timestamp_ntz"),
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def elapsed(start: Column, end: Column, unit: str) -> Column:
    """Return ``end - start`` in whole units, rounded down."""
    microseconds = call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))
    return floor_div(microseconds, MICROSECONDS_PER_UNIT[unit])
