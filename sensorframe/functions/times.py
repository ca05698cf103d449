"""Timestamp parsing, bucketing and formatting.

Everything is computed from the Unix epoch. Spark's calendar functions (`date_trunc`, `to_date`, `date_format`) use
the session time zone, and would shift hours and dates on a cluster that doesn't run in UTC.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Spark's cast alone would also accept date-only strings, surrounding whitespace and timestamps without a time zone.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?+(?:Z|[+-]\d\d:\d\d)\z"
)


def midnight(day: dt.date) -> dt.datetime:
    """Return midnight UTC at the start of the given date."""
    return dt.datetime.combine(day, dt.time(), dt.UTC)


def dates_between(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The date range {start_date} to {end_date} ends before it starts"
        )
    return [
        start_date + dt.timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def parse_iso_timestamp(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction]`` followed by ``Z`` or ``[+-]HH:mm``, truncating to microseconds.

    Any other string returns null, or fails the job if `strict` is set. Null input returns null in both modes.
    """
    text = as_column(text)
    parsed = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    if not strict:
        return parsed
    parse_error = F.raise_error(
        F.concat(F.lit("Invalid time text: '"), text, F.lit("'"))
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def time_bucket_index(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing the timestamp, counting from the epoch."""
    return F.floor(F.unix_seconds(ts) / bucket_seconds)


def time_bucket_start(bucket_index: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return F.timestamp_seconds(as_column(bucket_index) * bucket_seconds)


def floor_time(ts: ColumnOrName, bucket_seconds: int) -> Column:
    """Round a timestamp down to the start of its half-open, epoch-aligned bucket."""
    return time_bucket_start(time_bucket_index(ts, bucket_seconds), bucket_seconds)


def shift_time(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / (HOUR * MICROS_PER_SECOND)


def utc_date(ts: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(time_bucket_index(ts, HOUR), F.lit(24))


def in_date_range(ts: ColumnOrName, start_date: dt.date, end_date: dt.date) -> Column:
    """Check whether a timestamp falls in an inclusive UTC date range, in a form that supports predicate pushdown."""
    ts = as_column(ts)
    return (ts >= midnight(start_date)) & (
        ts < midnight(end_date + dt.timedelta(days=1))
    )


def iso_text(ts: ColumnOrName) -> Column:
    """The instant in UTC, cut to whole seconds, like ``2026-03-01T07:05:00Z``."""
    utc_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr(
        "INTERVAL 1 SECOND"
    ) * F.unix_seconds(ts)
    fallback = F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )
    # The optimizer resolves this branch at planning time. `date_format` is twice as fast but needs a UTC session.
    return F.when(
        F.current_timezone() == "UTC", F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    ).otherwise(fallback)


def from_utc_ntz(ts: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return F.concat(as_column(ts).cast("string"), F.lit("Z")).cast("timestamp")
