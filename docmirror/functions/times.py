"""Helpers for timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers are timezone-independent.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, lit, pmod, replace, rpad, weekday, when

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_WHOLE_SECOND_LENGTH = len("2000-01-01T00:00:00")
_MICROSECOND_LENGTH = len("2000-01-01T00:00:00.000000")
_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def start_of_day(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to midnight."""
    return datetime(timestamp.year, timestamp.month, timestamp.day)


def duration_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Convert ``duration`` to an interval literal."""
    return expr(f"INTERVAL {duration_micros(duration)} MICROSECONDS")


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, adding six fractional digits if nonzero."""
    text = replace(time.cast("string"), lit(" "), lit("T"))
    padded = rpad(text, _MICROSECOND_LENGTH, "0")
    return when(length(text) > _WHOLE_SECOND_LENGTH, padded).otherwise(text)


def parse_iso(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` with up to six fractional digits; return null otherwise."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds, treating every day as 24 hours."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def epoch_micros(time: Column) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), time)


def floor_time(time: Column, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval`` since the Unix epoch."""
    remainder = pmod(epoch_micros(time), lit(duration_micros(interval)))
    return time - expr("INTERVAL 1 MICROSECOND") * remainder


def is_weekend(time: Column) -> Column:
    """Check whether ``time`` falls on a Saturday or Sunday."""
    return weekday(time.cast("date")) >= 5
