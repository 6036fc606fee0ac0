"""Date and timestamp functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_TIME = (
    r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)"
    r"[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def parse_utc_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC, returning null if invalid."""
    utc_timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(text.rlike(rf"\A{_DATE} {_TIME_OF_DAY}\z"), utc_timestamp)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time with a UTC offset, returning null if invalid.

    Accepts basic, extended and reduced-precision formats.
    """
    normalized = regexp_replace(text, _ISO_TIME, "$1-$2-$3T$4:$5:$6.$7$8")
    zero_filled = regexp_replace(normalized, "(?<=[:.])(?![0-9])", "00")
    return when(text.rlike(_ISO_TIME), zero_filled.try_cast("timestamp_ltz"))
