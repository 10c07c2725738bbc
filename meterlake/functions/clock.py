"""Date and time functions that are independent of the session and system time zones.

Spark's ``hour``, ``to_date`` and ``date_trunc`` interpret timestamps in the session time zone.
These functions operate on epoch seconds instead and take the time zone as an argument.
"""

from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Berlin"
MINUTE, HOUR, DAY = 60, 3600, 86400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_STAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC, treating a naive datetime as UTC rather than system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return F.timestamp_micros(F.lit((as_utc(dt) - EPOCH) // timedelta(microseconds=1)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between ``end`` and ``start`` in whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def floor_time(ts: Column | str, seconds: int = 1) -> Column:
    """Floor ``ts`` to an epoch-aligned bucket of ``seconds``; hours and days align with UTC."""
    epoch_seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def utc_date(ts: Column | str) -> Column:
    """Return the date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def local_date(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Return the date of ``ts`` in ``zone``."""
    return utc_date(F.from_utc_timestamp(ts, zone))


def seconds_of_day(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Return the local wall-clock time as seconds since midnight."""
    return F.pmod(F.unix_seconds(F.from_utc_timestamp(ts, zone)), F.lit(DAY))


def local_hour(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Return the local hour of the day, from 0 to 23."""
    return (seconds_of_day(ts, zone) / HOUR).cast("int")


def local_time(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Return the local time in ``zone`` as a ``timestamp_ntz``."""
    micros = F.unix_micros(F.from_utc_timestamp(ts, zone))
    return F.timestamp_add(
        "MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_offset_seconds(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Return the UTC offset of ``zone`` at ``ts`` in seconds, positive when ahead of UTC."""
    return seconds_between(ts, F.from_utc_timestamp(ts, zone))


def in_daily_band(
    ts: Column | str, start: time, end: time, zone: str = DEFAULT_ZONE
) -> Column:
    """Check whether the local time of day is in ``[start, end)``, which may span midnight."""
    start_s, end_s = (
        t.hour * HOUR + t.minute * MINUTE + t.second for t in (start, end)
    )
    time_s = seconds_of_day(ts, zone)
    return (
        (time_s >= start_s) & (time_s < end_s)
        if start_s <= end_s
        else (time_s >= start_s) | (time_s < end_s)
    )


def format_time(ts: Column | str, zone: str = "UTC") -> Column:
    """Format ``ts`` in ``zone`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return local_time(floor_time(ts), zone).cast("string")


def parse_utc(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as UTC, returning null for anything else."""
    return F.when(text.rlike(_STAMP), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def local_to_utc(local_ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Convert a local time that was parsed as UTC to the actual UTC timestamp.

    Nonexistent times (DST gap) return null. Ambiguous times (DST overlap) use the earlier instant.
    """
    utc_ts = F.to_utc_timestamp(local_ts, zone)
    return F.when(F.from_utc_timestamp(utc_ts, zone) == local_ts, utc_ts)


def is_repeated_local_time(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Check whether ``ts`` is the first occurrence of an ambiguous local time (DST overlap)."""
    epoch_seconds = F.unix_seconds(ts)
    next_day = F.timestamp_seconds(epoch_seconds + DAY)
    dst_shift = utc_offset_seconds(ts, zone) - utc_offset_seconds(next_day, zone)
    offset_after_shift = utc_offset_seconds(
        F.timestamp_seconds(epoch_seconds + dst_shift), zone
    )
    return (dst_shift > 0) & (offset_after_shift == utc_offset_seconds(next_day, zone))
