"""Helpers for event time as UTC epoch seconds, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    octet_length,
    substring,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from txrisk.functions.values import as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
WEEK = 604800

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_time(text: Column | str) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss string as ``timestamp_ntz``; return null if invalid.

    The cast validates digits and calendar dates, but also accepts unpadded fields, fractional
    seconds, time zones and year 0. Byte-level checks reject those far more cheaply than a regex.
    """
    text = as_column(text)
    encoded = text.cast("binary")
    length = len(_TIMESTAMP_FORMAT)
    matches_format = (octet_length(text) == length) & (text > "0001")
    matches_format &= substring(encoded, length, 1).between(b"0", b"9")
    for position, char in enumerate(_TIMESTAMP_FORMAT, start=1):
        if not char.isalpha():
            matches_format &= substring(encoded, position, 1) == char.encode()
    return when(matches_format, text.try_cast("timestamp_ntz"))


def fractional_epoch_seconds(timestamp_ntz: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to exact epoch seconds, including the fractional part."""
    return (as_column(timestamp_ntz) - _epoch()).cast("decimal(18, 6)")


def epoch_seconds(time: Column | str, data_type: DataType) -> Column:
    """Convert a string, timestamp, ``timestamp_ntz`` or integer column to whole epoch seconds."""
    time = as_column(time)
    if isinstance(data_type, StringType):
        return (parse_time(time) - _epoch()).cast("long")
    if isinstance(data_type, TimestampNTZType):
        return floor(fractional_epoch_seconds(time)).cast("long")
    if isinstance(data_type, TimestampType):
        return unix_seconds(time)
    if isinstance(data_type, IntegralType):
        return time.cast("long")
    raise TypeError(
        f"cannot read a column of type {data_type.simpleString()} as event time"
    )


def epoch_to_timestamp_ntz(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``."""
    return _epoch() + as_column(seconds).cast("interval second")


def time_text(seconds: int) -> str:
    """Format epoch seconds as a timestamp string, clamped to years 1 through 9999."""
    epoch = datetime(1970, 1, 1)
    offset = min(
        max(timedelta(seconds=seconds), datetime.min - epoch), datetime.max - epoch
    )
    return (epoch + offset).isoformat(" ", "seconds")


def time_bucket(seconds: Column | str, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing a time, counted from the epoch."""
    return floor(as_column(seconds) / width)


def utc_date(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(time_bucket(seconds, DAY).cast("int"))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
