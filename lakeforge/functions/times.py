"""Zone-less time helpers.

TIMESTAMP_NTZ values carry no zone, but several built-ins (``date_trunc``, and microsecond
``timestampadd``/``timestampdiff``) pass through the session time zone and shift values that
fall in a daylight-saving gap or overlap; ``window`` also drops rows whose time is null. These
helpers work only on the value's own calendar fields, keep nulls, and give the same answer in
every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ value, from its own fields."""
    days = F.unix_date(F.to_date(c)).cast("long")
    minutes = (F.hour(c) * 60 + F.minute(c)).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * MICROS_PER_DAY + minutes * MICROS_PER_MINUTE + seconds


def from_micros(c: Column) -> Column:
    """TIMESTAMP_NTZ from microseconds since 1970-01-01 00:00, built from calendar fields."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(c / MICROS_PER_DAY).cast("int"))
    tod = c - F.floor(c / MICROS_PER_DAY) * MICROS_PER_DAY
    hour = F.floor(tod / MICROS_PER_HOUR).cast("int")
    minute = F.floor((tod % MICROS_PER_HOUR) / MICROS_PER_MINUTE).cast("int")
    second = ((tod % MICROS_PER_MINUTE).cast("decimal(20,0)") / 1_000_000).cast("decimal(16,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)


def day_start(c: Column) -> Column:
    """Midnight of the timestamp's day, as TIMESTAMP_NTZ."""
    return F.to_date(c).cast("timestamp_ntz")


def floor_hour(c: Column) -> Column:
    """The timestamp floored to the clock hour, still TIMESTAMP_NTZ."""
    d = F.to_date(c)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.hour(c), F.lit(0), F.lit(0))


def plus_micros(c: Column, micros: Column | int) -> Column:
    """A TIMESTAMP_NTZ moved by a number of microseconds, without passing through a zone."""
    step = micros if isinstance(micros, Column) else F.lit(int(micros))
    return from_micros(ntz_micros(c) + step)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both TIMESTAMP_NTZ)."""
    return ntz_micros(end) - ntz_micros(start)


def month_start(c: Column) -> Column:
    """First day of the month of a timestamp or date, as DATE."""
    return F.trunc(F.to_date(c), "month")
