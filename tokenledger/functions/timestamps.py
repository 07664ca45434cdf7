"""Request-time parsing: strict ISO-8601 text to a UTC instant."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tokenledger.functions.values import col

# Readable request time: date, ``T`` or one space, time with seconds, an optional
# 1-6 digit fraction and an optional ``Z`` or +-HH:MM offset. ``\z`` is the very end
# of the text, so a trailing newline is not accepted.
READABLE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"
OFFSET_SUFFIX = r"[+-]\d{2}:\d{2}\z"


def is_readable_time(text: str | Column) -> Column:
    return col(text).rlike(READABLE_TIME)


def parse_request_time(text: str | Column) -> Column:
    """The instant written in ``text``; NULL for NULL, empty or unreadable text.

    Text without an offset is UTC whatever the session time zone, because a
    ``Z`` is appended before the cast. Impossible dates and times (month 13,
    hour 99, 30 February) fail the cast and give NULL.
    """
    text = col(text)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(is_readable_time(text), zoned.try_cast("timestamp"))


def time_form(text: str | Column) -> Column:
    """Classify raw time text as null, utc_z, offset, no_zone or unreadable."""
    text = col(text)
    # The parse sits in the first condition, so it is evaluated once per row.
    return (F.when(parse_request_time(text).isNull(), F.when(text.isNull(), "null").otherwise("unreadable"))
            .when(text.endswith("Z"), "utc_z")
            .when(text.rlike(OFFSET_SUFFIX), "offset")
            .otherwise("no_zone"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, to the microsecond."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1e6)


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
