"""UTC time arithmetic. All functions use epoch values, so results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    substring,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = 3_600
DAY = 86_400

_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?\z"

# Non-ISO UTC timestamp formats sent by video players. Ambiguous dates are parsed day-first.
_FALLBACK_FORMATS = (
    "yyyy-MM-dd HH:mm[:ss]",
    "dd/MM/yyyy HH:mm[:ss]",
    "dd.MM.yyyy HH:mm[:ss]",
    "yyyyMMddHHmmss",
)

# The epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its fixed-length period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 string into a timestamp with second precision; return null for invalid input.

    Strings without an offset are treated as UTC. Fractional seconds are truncated, so an event is never rounded
    into the next day.
    """
    has_offset = substring(text, -6, 1).isin("+", "-")
    utc_offset = when(has_offset, substring(text, -6, 6)).otherwise("Z")
    timestamp = concat(substring(text, 1, 19), utc_offset).try_cast("timestamp")
    is_in_range = text.between("0002", "9999") | unix_seconds(timestamp).between(
        *_EPOCH_SECONDS_RANGE
    )
    return when(text.rlike(_ISO_TIME) & is_in_range, timestamp)


def parse_fallback_time(text: Column) -> Column:
    """Parse epoch seconds, epoch milliseconds or a fallback format into a timestamp; return null for other input."""
    epoch_value = text.try_cast("long")
    seconds = when(text.rlike(r"\A\d{9,10}\z"), epoch_value).when(
        text.rlike(r"\A\d{13}\z"), floor(epoch_value / 1_000)
    )
    parse_attempts = (
        try_to_timestamp(concat(text, lit("Z")), lit(f"{pattern}X"))
        for pattern in _FALLBACK_FORMATS
    )
    return coalesce(timestamp_seconds(seconds), *parse_attempts)


def format_iso_time(timestamp: Column | str) -> Column:
    """An instant as UTC text with six fraction digits, like ``2025-03-03T09:05:00.000000+00:00``."""
    second_of_day = pmod(unix_seconds(timestamp), lit(DAY))
    return format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_date(timestamp).cast("string"),
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / 60),
        second_of_day % 60,
        pmod(unix_micros(timestamp), lit(1_000_000)),
    )
