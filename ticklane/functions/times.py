"""Timestamp conversion and epoch-aligned bucketing, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, to_column

MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
TEN_MINUTES = timedelta(minutes=10)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds."""
    return to_millis(as_utc(dt) - _EPOCH)


def datetime_from_millis(epoch_ms: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return _EPOCH + timedelta(milliseconds=epoch_ms)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal that supports predicate pushdown."""
    return F.timestamp_micros(F.lit(to_micros(as_utc(dt) - _EPOCH)))


def calendar_millis(epoch_ms: ColumnOrName) -> Column:
    """Return ``epoch_ms`` if it falls within years 1 to 9999, otherwise null."""
    epoch_ms = to_column(epoch_ms)
    return F.when(
        epoch_ms.between(epoch_millis(datetime.min), epoch_millis(datetime.max)),
        epoch_ms,
    )


def from_millis(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside years 1 to 9999."""
    return F.timestamp_millis(calendar_millis(epoch_ms))


def floor_millis(epoch_ms: ColumnOrName, width: timedelta) -> Column:
    """Round epoch milliseconds down to the start of their bucket."""
    return to_column(epoch_ms) - F.pmod(epoch_ms, F.lit(to_millis(width)))


def bucket_of_millis(epoch_ms: ColumnOrName, width: timedelta) -> Column:
    """Return the bucket start timestamp for ``epoch_ms``; null outside years 1 to 9999."""
    return F.timestamp_millis(floor_millis(calendar_millis(epoch_ms), width))


def bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Round a timestamp down to the start of its bucket."""
    epoch_us = F.unix_micros(ts)
    return F.timestamp_micros(epoch_us - F.pmod(epoch_us, F.lit(to_micros(width))))


def add_duration(ts: ColumnOrName, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp, ignoring DST and other local clock changes."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def format_local_time(ts: ColumnOrName, zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in the given time zone."""
    seconds = F.unix_seconds(F.from_utc_timestamp(ts, zone))
    return F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    ).cast("string")


def hour_label(ts: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp as a ``yyyyMMddHH`` integer, for use in folder names."""
    date = utc_date(ts)
    date_key = (F.year(date) * 100 + F.month(date)) * 100 + F.day(date)
    return date_key.cast("bigint") * 100 + F.floor(
        F.pmod(F.unix_seconds(ts), F.lit(86_400)) / 3_600
    )


def format_iso(ts: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with microsecond precision."""
    date_time = F.replace(format_local_time(ts), F.lit(" "), F.lit("T"))
    fraction = F.lpad(
        F.pmod(F.unix_micros(ts), F.lit(1_000_000)).cast("string"), 6, "0"
    )
    return F.concat(date_time, F.lit("."), fraction, F.lit("Z"))
