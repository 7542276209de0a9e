"""Time keys in UTC, computed from epoch microseconds so they do not depend on the session's
time zone: millisecond event time, UTC date and hour, the YYYYMM month key and text stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def to_millis(time: Column) -> Column:
    """The instant truncated to whole milliseconds, as the metrics table stores it."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / 1_000) * 1_000)


def utc_date(time: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(time: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def yyyymm(time: Column) -> Column:
    """year * 100 + month of the instant's UTC date, as an int."""
    day = utc_date(time)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def _two(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def utc_parts(time: Column) -> dict[str, Column]:
    """Zero-padded UTC text parts of an instant: year, month, day, hour, minute, second and
    six-digit microseconds."""
    day = utc_date(time)
    micros = F.unix_micros(time)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month": _two(F.month(day)),
        "day": _two(F.dayofmonth(day)),
        "hour": _two(F.floor(of_day / MICROS_PER_HOUR)),
        "minute": _two(F.floor(F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / 60_000_000)),
        "second": _two(F.floor(F.pmod(of_day, F.lit(60_000_000)) / MICROS_PER_SECOND)),
        "micros": F.lpad(F.pmod(micros, F.lit(MICROS_PER_SECOND)).cast("string"), 6, "0"),
    }
