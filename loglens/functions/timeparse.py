"""Event-time expressions for CLF timestamps and UTC time buckets.

Every expression here is independent of the session time zone: CLF wall-clock text
is parsed with an explicit ``+0000`` offset, and buckets are computed on epoch
microseconds, so a one-day bucket always starts at a UTC midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CLF date text, with English month abbreviations: 01/Jul/2024:10:00:00
CLF_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def date_text(ts_raw: Column) -> Column:
    """The CLF date text: ``ts_raw`` without its leading ``[``."""
    return F.when(ts_raw.startswith("["), ts_raw.substr(F.lit(2), F.length(ts_raw))).otherwise(ts_raw)


def parse_utc(text: Column, fmt: str) -> Column:
    """Parse ``text`` with ``fmt`` as UTC wall-clock time; NULL when it does not fit."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))


def wall_clock_ts(ts_raw: Column) -> Column:
    """Event time: the line's wall-clock time read as UTC, its offset ignored."""
    return parse_utc(date_text(ts_raw), CLF_TIME_FORMAT)


def offset_seconds(tz_raw: Column) -> Column:
    """Seconds east of UTC from ``tz_raw`` such as ``-0400]``; NULL unless it is a
    sign followed by four digits and the closing bracket."""
    ok = tz_raw.rlike(r"^[+-][0-9]{4}\]\z")
    sign = F.when(tz_raw.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = tz_raw.substr(2, 2).cast("int")
    minutes = tz_raw.substr(4, 2).cast("int")
    return F.when(ok, sign * (hours * SECONDS_PER_HOUR + minutes * SECONDS_PER_MINUTE))


def offset_instant(ts_raw: Column, tz_raw: Column) -> Column:
    """True instant of a CLF time: wall clock minus the line's own offset."""
    wall = wall_clock_ts(ts_raw)
    return F.timestamp_micros(F.unix_micros(wall) - offset_seconds(tz_raw).cast("long") * MICROS_PER_SECOND)


def floor_to(ts: Column, seconds: int) -> Column:
    """Start of the UTC bucket of ``seconds`` that holds ``ts`` (aligned to the epoch)."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def day_start(ts: Column) -> Column:
    """UTC midnight that starts the day of ``ts``."""
    return floor_to(ts, SECONDS_PER_DAY)


def hour_start(ts: Column) -> Column:
    return floor_to(ts, SECONDS_PER_HOUR)


def minute_start(ts: Column) -> Column:
    return floor_to(ts, SECONDS_PER_MINUTE)


def day_epoch(date: Column) -> Column:
    """Epoch second of UTC midnight of a ``dd/MMM/yyyy`` date text; NULL if invalid."""
    return F.unix_seconds(parse_utc(date, "dd/MMM/yyyy"))
