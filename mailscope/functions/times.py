"""Helpers for received timestamps. All use ``timestamp_ntz`` and ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Received timestamps are stored in India Standard Time (Asia/Kolkata).
LOCAL_ZONE = "+05:30"

_EPOCH_MILLIS = r"\A[0-9]{1,14}\z"
_TIME_TEXT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_TIME_TEXT_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def epoch() -> Column:
    """Return the Unix epoch as a ``timestamp_ntz``."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def is_epoch_millis(text: Column) -> Column:
    """Check whether ``text`` consists of 1 to 14 ASCII digits. Never returns null."""
    return F.coalesce(text.rlike(_EPOCH_MILLIS), F.lit(False))


def from_epoch_millis(text: Column) -> Column:
    """Parse an epoch milliseconds string to a UTC timestamp, returning null for invalid input."""
    millis = F.when(is_epoch_millis(text), text.try_cast("long"))
    return F.timestamp_add("MILLISECOND", millis, epoch())


def from_instant(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to the UTC ``timestamp_ntz`` stored in the tables."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def local_time_text(utc_ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Format a UTC timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``zone``, truncated to the second."""
    # date_format would shift timestamps that fall in a DST gap of the session time zone.
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    return F.substring(local_ts.cast("string"), 1, _TIME_TEXT_LENGTH)


def parse_time(text: Column) -> Column:
    """Parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    return F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Return the date part of ``parse_time(text)``, without time zone conversion."""
    return parse_time(text).cast("date")


def parse_hour(text: Column) -> Column:
    """Return ``parse_time(text)`` truncated to the hour."""
    # Avoid date_trunc, which converts through the session time zone.
    hour_start = F.concat(F.substring_index(text, ":", 1), F.lit(":00:00"))
    return F.when(parse_time(text).isNotNull(), hour_start.try_cast("timestamp_ntz"))


def to_utc(local_ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local timestamp in ``zone`` to UTC."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(20, 6)")).cast("long")


def trailing_week_ends(day: Column) -> Column:
    """Return an array of the end dates of all trailing 7-day windows that contain ``day``."""
    return F.array(*(F.date_add(day, offset) for offset in range(7)))
