"""Day suffixes, UTC and local dates, and the minute keys of revenue exports.

Arithmetic on epoch numbers is used where it gives the same answer as the
calendar functions, so those results do not depend on the session time zone.
Wall-clock conversions need the session zone to be UTC (see
``hitweave.session.configure``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text[:10])


def as_utc_datetime(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(str(value))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def shard_suffix(as_of: dt.date | str, lag_days: int = 0) -> str:
    """The ``yyyyMMdd`` day ``lag_days`` before ``as_of``: the daily shard name."""
    return (as_date(as_of) - dt.timedelta(days=lag_days)).strftime("%Y%m%d")


def retention_cutoff(as_of: dt.date | str, days: int) -> int:
    """Epoch seconds of UTC midnight ``days`` before ``as_of``."""
    day = as_date(as_of) - dt.timedelta(days=days)
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def epoch_seconds(moment: dt.datetime | str) -> int:
    return int(as_utc_datetime(moment).timestamp())


def is_day_rollover(now: dt.datetime | str, granularity: str = "minute") -> bool:
    """True in the first minute (or hour) of the UTC day."""
    moment = as_utc_datetime(now)
    if granularity == "hour":
        return moment.hour == 0
    return moment.hour == 0 and moment.minute == 0


def utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_date_of_micros(micros: Column | str) -> Column:
    """UTC calendar date of an epoch-microseconds value."""
    per_day = SECONDS_PER_DAY * MICROS_PER_SECOND
    return F.date_from_unix_date(F.floor(_col(micros) / per_day).cast("int"))


def local_datetime(seconds: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of an epoch-seconds instant in IANA ``zone``, without zone."""
    shifted = F.from_utc_timestamp(F.timestamp_seconds(_col(seconds)), _col(zone))
    return shifted.cast("timestamp_ntz")


def local_date(seconds: Column | str, zone: Column | str) -> Column:
    """Calendar date of an epoch-seconds instant in IANA ``zone``."""
    return F.to_date(local_datetime(seconds, zone))


def utc_hour(micros: Column | str) -> Column:
    hours = F.floor(_col(micros) / (3600 * MICROS_PER_SECOND))
    return F.pmod(hours, F.lit(24))


def utc_minute(micros: Column | str) -> Column:
    """UTC minute of the hour, 0 to 59, of an epoch-microseconds value."""
    minutes = F.floor(_col(micros) / (60 * MICROS_PER_SECOND))
    return F.pmod(minutes, F.lit(60)).cast("int")


def hour_key(event_date: Column | str, micros: Column | str) -> Column:
    """``event_date`` followed by the two-digit UTC hour: ``yyyyMMddHH``.

    The day is the property's own day while the hour is UTC; the ledger keys
    minutes this way, so reconciliation has to build the same key.
    """
    return F.concat(_col(event_date), F.lpad(utc_hour(micros).cast("string"), 2, "0"))


def minute_time(hour_of_the_day: Column | str, minute: Column | str) -> Column:
    """Timestamp of an hour key and an unpadded minute, read as UTC."""
    text = F.concat(_col(hour_of_the_day), F.lpad(_col(minute).cast("string"), 2, "0"))
    return F.try_to_timestamp(text, F.lit("yyyyMMddHHmm"))
